"""Helpers for building test inputs and comparing results."""

import math
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.sources.tables import SCHEMAS, create_local_table, get_table_path

_DUCKDB_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def make_input_table(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Build a DataFrame with an input table's schema, filling omitted columns with null."""
    columns = [column.split()[0] for column in SCHEMAS[table_name].split(",")]
    rows = list(rows)
    assert all(set(row) <= set(columns) for row in rows)
    return create_local_table(
        spark, ([row.get(c) for c in columns] for row in rows), SCHEMAS[table_name]
    )


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Iterable,
    data_type="string",
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = create_local_table(spark, enumerate(values), f"place int, value {data_type}")
    return [
        result
        for _, result in sorted(df.select("place", function(col("value"))).collect())
    ]


def read_table_records(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(get_table_path(data_dir, table_name)).to_pylist()


def assert_rows_equal(actual: DataFrame | Iterable, expected: Iterable) -> None:
    """Assert that rows are equal, ignoring order and allowing a floating-point tolerance."""
    if isinstance(actual, DataFrame):
        actual = actual.collect()
    actual, expected = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame's schema and rows match ``sql`` run in DuckDB on the same tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(get_table_path(data_dir, name))
            if path.exists():
                parquet_glob = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{parquet_glob}')"
                )
        result = connection.sql(sql)
        assert df.columns == result.columns
        for (name, spark_type), duckdb_type in zip(df.dtypes, map(str, result.types)):
            if "<" not in spark_type:
                assert spark_type == _DUCKDB_TYPES.get(
                    duckdb_type, duckdb_type.lower()
                ), name
        assert_rows_equal(df, result.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_bytes_read(spark: SparkSession) -> int:
    """Return the total bytes read from files so far by a local session, including its tasks."""
    fs_stats = (
        spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )
    return sum(stats.getBytesRead() for stats in fs_stats)


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row: tuple):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value for value in row if isinstance(value, float)]
    return non_floats, [math.inf if math.isnan(value) else value for value in floats]


def _is_close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (a != a and b != b)
    return a == b
