"""Reports and jobs, with one package per subject area.

In each package, ``queries`` runs the subject area's queries on a directory of input tables, and
``duckdb_sql`` provides equivalent SQL to validate the results independently.
"""
