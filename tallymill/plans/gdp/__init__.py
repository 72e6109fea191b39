"""GDP-by-country pipeline: loads saved pages and API responses into tables, history and reports.

A dataset is a single country ranking with its own files, rows and log entries. Names and codes
are scoped to their dataset, and all datasets are processed together.
"""
