"""Quoting for identifiers that come from input files or callers."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Return the top-level column with this exact name, even if it contains dots."""
    return col(quote_identifier(name))
