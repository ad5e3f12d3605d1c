"""Generic DataFrame operators, independent of the sales and weather domain."""
