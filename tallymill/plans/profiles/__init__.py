"""Data profiling for tables and CSV files."""
