"""Readers and writers for tables, delimited and plain text, HTML, JSON and the catalog."""
