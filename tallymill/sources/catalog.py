"""Helpers for managing Spark catalog tables and running SQL scripts against them."""

import re
from collections.abc import Mapping
from typing import Any, Literal

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.identifiers import quote_identifier
from tallymill.sources.files import list_names
from tallymill.sources.scratch import make_scratch_path, make_unique_name

IfExists = Literal["replace", "fail", "ignore"]

_SAVE_MODES = {"replace": "overwrite", "fail": "errorifexists", "ignore": "ignore"}

_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
_QUOTED_PATTERN = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
_STATEMENT_PATTERN = re.compile(
    rf"(?:{_COMMENT_PATTERN}|{_QUOTED_PATTERN}|[^;])++", re.DOTALL
)
_EMPTY_STATEMENT_PATTERN = re.compile(rf"(?:{_COMMENT_PATTERN}|\s)*+", re.DOTALL)


def run_script(
    spark: SparkSession, script: str, args: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run SQL statements in order and return the result of the last one.

    A semicolon inside quotes or a comment does not end a statement. ``args`` are bound to
    ``:name`` parameter markers. Unlike in a ``BEGIN ... END`` block, a final query stays lazy.
    """
    statements = [
        s
        for s in _STATEMENT_PATTERN.findall(script)
        if not _EMPTY_STATEMENT_PATTERN.fullmatch(s)
    ]
    if not statements:
        raise ValueError("The script holds no statement")
    results = [spark.sql(statement, args=dict(args or {})) for statement in statements]
    return results[-1]


def register_parquet_views(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Register each ``<name>.parquet`` in a folder as a temp view and return them keyed by name."""
    tables = {}
    for file_name in list_names(spark, data_dir, "*.parquet"):
        name = file_name.removesuffix(".parquet")
        tables[name] = spark.read.parquet(f"{data_dir}/{file_name}")
        tables[name].createOrReplaceTempView(quote_identifier(name))
    return tables


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create a database at ``location`` if it does not already exist."""
    statement = (
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION :location"
    )
    spark.sql(statement, args={"location": location})


def create_scratch_database(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named database in the shared folder and return its name."""
    database = make_unique_name(prefix)
    create_database(spark, database, make_scratch_path(spark, prefix))
    return database


def save_table(df: DataFrame, table: str, if_exists: IfExists = "fail") -> DataFrame:
    """Save a DataFrame as a Parquet table and return the resulting table."""
    if if_exists not in _SAVE_MODES:
        raise ValueError(
            f"if_exists must be one of {sorted(_SAVE_MODES)}, not {if_exists!r}"
        )
    df.write.saveAsTable(table, format="parquet", mode=_SAVE_MODES[if_exists])
    return df.sparkSession.table(table)


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """Return the sorted table names in a database, excluding temporary views."""
    tables = spark.sql(f"SHOW TABLES IN {quote_identifier(database)}").collect()
    return sorted(table.tableName for table in tables if not table.isTemporary)


def has_column(spark: SparkSession, table: str, column: str) -> bool:
    """Return whether a table has a column. As in Spark, names are case-insensitive."""
    return column.lower() in (name.lower() for name in spark.table(table).columns)


def add_column_if_absent(
    spark: SparkSession, table: str, column: str, data_type: str
) -> bool:
    """Add a nullable column without rewriting data files, and return whether it was added."""
    if has_column(spark, table, column):
        return False
    statement = f"ALTER TABLE IDENTIFIER(:table) ADD COLUMNS ({quote_identifier(column)} {data_type})"
    spark.sql(statement, args={"table": table})
    return True
