"""Readers and writers for data outside the warehouse: tables, CSV, JSON and HTTP."""
