"""Generic, table-agnostic DataFrame operators.

They assume that data may be heavily skewed toward a single key. Column names that start with
an underscore are reserved for temporary columns.
"""
