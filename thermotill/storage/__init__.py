"""Storage layer: Parquet tables in a warehouse folder, and shared scratch space."""
