"""Read the monthly trip files, handling schema drift between months."""

import re
from collections.abc import Iterator, Sequence
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from tallymill.functions.times import parse_iso_time
from tallymill.sources.files import list_names
from tallymill.sources.tables import SCHEMAS

_MONTHLY_FILE_GLOB = "*[0-9][0-9][0-9][0-9]-[0-9][0-9]{,.parquet}"
_FILE_MONTH_PATTERN = re.compile(r"([0-9]{4}-[0-9]{2})(?:\.parquet)?\Z")


def list_files_by_month(
    spark: SparkSession, directory: str
) -> dict[str | None, list[str]]:
    """Group the paths in a directory by their month suffix, as in ``trips_2024-03.parquet``.

    Paths without a month suffix are grouped under ``None``.
    """
    paths_by_month = {}
    for name in list_names(spark, directory):
        month_match = _FILE_MONTH_PATTERN.search(name)
        paths_by_month.setdefault(month_match[1] if month_match else None, []).append(
            f"{directory}/{name}"
        )
    return paths_by_month


def read_trip_files(spark: SparkSession, location: str) -> DataFrame:
    """Read a Parquet file, or all files in a directory, into a single trips DataFrame."""
    if not list_names(spark, location, _MONTHLY_FILE_GLOB):
        return read_month(spark, [location])
    paths_by_month = list_files_by_month(spark, location)
    return reduce(
        DataFrame.union,
        (read_month(spark, paths, m) for m, paths in paths_by_month.items()),
    )


def read_month(
    spark: SparkSession, paths: Sequence[str], month: str | None = None
) -> DataFrame:
    """Read files and conform them to the trip schema, setting ``file_month`` to ``month`` if given.

    Missing columns are filled with null. The Parquet reader cannot convert types, so a drifted
    column is read as its stored type and then cast. Timestamp strings such as
    ``2024-03-05 16:30:00`` are parsed; unparseable strings become null.
    """
    paths_by_schema = {}
    for schema, schema_paths in _group_paths_by_schema(spark, paths):
        paths_by_schema.setdefault(schema, []).extend(schema_paths)
    dfs = (
        _read_and_conform(spark, group, schema, month)
        for schema, group in paths_by_schema.items()
    )
    return reduce(DataFrame.union, dfs)


def _group_paths_by_schema(
    spark: SparkSession, paths: Sequence[str]
) -> Iterator[tuple[StructType, Sequence]]:
    """Yield (merged schema, paths) pairs for groups of paths with compatible schemas.

    Spark merges any number of Parquet footers in one job. Only when the merge fails are the paths
    bisected, or a directory expanded, to isolate the conflicting files.
    """
    try:
        yield spark.read.parquet(*paths, mergeSchema=True).schema, paths
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        if len(paths) == 1:
            paths = [f"{paths[0]}/{name}" for name in list_names(spark, paths[0])]
        if not paths:
            raise
        for half in filter(None, (paths[: len(paths) // 2], paths[len(paths) // 2 :])):
            yield from _group_paths_by_schema(spark, half)


def _read_and_conform(
    spark: SparkSession,
    paths: Sequence[str],
    source_schema: StructType,
    month: str | None,
) -> DataFrame:
    target_schema = StructType.fromDDL(SCHEMAS["taxi_trips"])
    source_types = {field.name.lower(): field.dataType for field in source_schema}
    read_schema = StructType(
        [
            StructField(f.name, source_types.get(f.name, f.dataType))
            for f in target_schema
        ]
    )

    def conform_column(field: StructField) -> Column:
        if field.name == "file_month" and month:
            return lit(month)
        if (
            source_types.get(field.name) == StringType()
            and field.dataType == TimestampNTZType()
        ):
            return parse_iso_time(col(field.name))
        return col(field.name).try_cast(field.dataType)

    trips = spark.read.schema(read_schema).parquet(*paths)
    return trips.select(
        *(conform_column(field).alias(field.name) for field in target_schema)
    )
