"""Joins that tolerate heavily skewed keys."""

import logging
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, octet_length, struct
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tallymill.functions.identifiers import quoted_col
from tallymill.sources.scratch import materialize_with_metrics

_log = logging.getLogger(__name__)

MAX_BROADCAST_BYTES = 64 * 1024 * 1024

JoinKind = Literal["inner", "left", "right", "full"]


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize one side of a join and hint a broadcast if its size is within ``max_bytes``.

    Without a hint, Spark only discovers that an aggregate is small after it has started shuffling
    the other side. Larger inputs use a sort-merge join, where adaptive query execution (AQE)
    splits the other side's skewed partitions.
    """
    materialized_df, metrics = materialize_with_metrics(
        df, size=F.sum(_estimate_row_bytes(df))
    )
    size_bytes = metrics["size"] or 0
    strategy = "broadcast" if size_bytes <= max_bytes else "shuffle_merge"
    _log.info(
        "Joining %d bytes of %s by %s", size_bytes, ", ".join(df.columns), strategy
    )
    return materialized_df.hint(strategy)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table that has one row per key, using null-safe equality.

    AQE splits a hot key only if both sides are shuffled for the join. An aggregate is already
    partitioned by its key, which would send all rows of a hot key to one task. A null-safe join
    partitions by different expressions, which forces a separate shuffle of the lookup side.
    """
    key_aliases = {name: f"_key_{i}" for i, name in enumerate(key)}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def with_group_stats(
    df: DataFrame, group_cols: Sequence[str], **stats: Column
) -> DataFrame:
    """Add group aggregates to every row, or global aggregates if ``group_cols`` is empty.

    A window would shuffle each group into a single task, so this uses partial aggregation and
    joins the results back instead. ``df`` is scanned twice. Null keys form their own group.
    """
    aggregates = [stat.alias(name) for name, stat in stats.items()]
    if not group_cols:
        global_stats = df.agg(struct(*aggregates)).scalar()
        return (
            df.withColumn("_stats", global_stats).select("*", "_stats.*").drop("_stats")
        )
    return lookup_join(
        df, broadcast_if_small(df.groupBy(*group_cols).agg(*aggregates)), group_cols
    )


def join_one_to_many(
    parents: DataFrame, children: DataFrame, key: str, how: JoinKind
) -> DataFrame:
    """Join a parent table with one row per key (left) to a child table with many (right).

    Adds ``has_parent`` and ``has_child``. AQE can split a hot key in the child table only if the
    join does not preserve unmatched parents. Those are therefore found with a separate anti join
    against the distinct child keys.
    """
    if how not in ("inner", "left", "right", "full"):
        raise ValueError(f"Unknown kind of join: {how!r}")
    flagged_parents = parents.withColumn("has_parent", lit(True))
    joined = children.withColumn("has_child", lit(True)).join(
        flagged_parents, key, "left" if how in ("right", "full") else "inner"
    )
    if how in ("left", "full"):
        unmatched_parents = anti_join(flagged_parents, children, [key], is_unique=True)
        joined = joined.unionByName(unmatched_parents, allowMissingColumns=True)
    return joined.fillna(False, ["has_parent", "has_child"])


def semi_join(
    df: DataFrame, other: DataFrame, key: Sequence[str], is_unique: bool = False
) -> DataFrame:
    """Return rows whose key occurs in ``other`` (``EXISTS``), deduplicating its keys first.

    Set ``is_unique`` if the key is unique in ``df``; this rules out hot keys and saves a shuffle.
    """
    return _existence_join(df, other, key, is_unique, "left_semi")


def anti_join(
    df: DataFrame, other: DataFrame, key: Sequence[str], is_unique: bool = False
) -> DataFrame:
    """Return the rows that ``semi_join`` excludes (``NOT EXISTS``). Null keys never match."""
    return _existence_join(df, other, key, is_unique, "left_anti")


def with_any_all_flags(df: DataFrame, column: str, values_df: DataFrame) -> DataFrame:
    """Add ``equals_any`` and ``equals_all``: SQL's ``= ANY`` and ``= ALL``, which Spark lacks.

    ``values_df`` has one column, whose nulls are ignored. ``equals_all`` is true if no value
    differs, which only requires checking the minimum and maximum. Neither flag is ever null.
    """
    non_null_values = values_df.toDF("_value").dropna()
    row_value = col(column)
    bounds = non_null_values.agg(
        struct(F.min("_value").alias("low"), F.max("_value").alias("high"))
    )
    any_differs = (col("_bounds.low") != row_value) | (col("_bounds.high") != row_value)
    return (
        df.join(non_null_values.distinct(), row_value == col("_value"), "left")
        .withColumn("_bounds", bounds.scalar())
        .withColumn("equals_any", col("_value").isNotNull())
        .withColumn("equals_all", ~coalesce(any_differs, lit(False)))
        .drop("_value", "_bounds")
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's in-memory size: 8 bytes per column plus any variable-length data."""
    size = lit(8 * (len(df.columns) + 1)).cast("bigint")
    for field in df.schema:
        is_nested = not isinstance(field.dataType, AtomicType)
        if is_nested or isinstance(field.dataType, (StringType, BinaryType)):
            length = octet_length(quoted_col(field.name).cast("string"))
            size += coalesce(length, lit(0))
    return size


def _existence_join(
    df: DataFrame, other: DataFrame, key: Sequence[str], is_unique: bool, how: str
) -> DataFrame:
    for name in key:
        other = other.filter(isnotnull(name))
    distinct_keys = other.select(*key).distinct()
    if is_unique:
        return df.join(distinct_keys, list(key), how).select(*df.columns)
    return lookup_join(df, distinct_keys, key, how)
