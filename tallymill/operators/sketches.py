"""Approximate aggregations using fixed-size sketches, for when exact ones shuffle too much data."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from tallymill.operators.quantiles import QUARTILES

_MERGE_PARTITIONS = 64
# 2**14 registers give distinct counts a standard error of 0.8%.
_HLL_PRECISION = 14


def merger() -> Column:
    """Return a salt key that distributes partial sketches, so no single task merges them all."""
    return (spark_partition_id() % _MERGE_PARTITIONS).alias("merger")


def approx_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float] = QUARTILES,
    rank_error: float = 0.004,
) -> DataFrame:
    """Return approximate quantiles per group, with exact ``n``, ``min_value`` and ``max_value``.

    Each input task shuffles one sketch per group, whose size grows as ``rank_error`` decreases.
    """
    estimates = percentile_approx(
        value_col, list(probabilities.values()), math.ceil(1 / rank_error)
    )
    return df.groupBy(*group_cols).agg(
        count(value_col).alias("n"),
        F.min(value_col).alias("min_value"),
        *(estimates[i].alias(name) for i, name in enumerate(probabilities)),
        F.max(value_col).alias("max_value"),
    )


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch, mergeable with ``hll_union_agg``.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _HLL_PRECISION)


def approx_frequent_items(df: DataFrame, item_col: str, min_share: float) -> DataFrame:
    """Return a column's frequent values, with ``n_estimate`` and the exact non-null ``total``.

    Every value in at least ``min_share`` of the non-null rows is returned, and none below half
    that share. The sketch's error is less than ``0.25 * min_share``, so a threshold of
    ``0.75 * min_share`` guarantees both. Only sketches are shuffled.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    max_items_tracked = lit(math.ceil(16 / min_share))
    partial_df = (
        df.filter(isnotnull(item_col))
        .groupBy(merger())
        .agg(
            call_function(
                "approx_top_k_accumulate", col(item_col), max_items_tracked
            ).alias("sketch"),
            count("*").alias("total"),
        )
    )
    # Group by a constant so that empty input, which has no sketch to combine, yields no rows.
    merged_df = partial_df.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    num_candidates = lit(math.ceil(2 / min_share))
    top_items = call_function("approx_top_k_estimate", col("sketch"), num_candidates)
    items_df = merged_df.select(
        inline(top_items).alias(item_col, "n_estimate"), "total"
    )
    return items_df.filter(col("n_estimate") >= 0.75 * min_share * col("total"))
