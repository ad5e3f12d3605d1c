"""Statistical models of how weather, stores and customers affect sales."""
