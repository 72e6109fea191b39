"""Exact quantiles that, unlike ``percentile``, do not buffer a whole group in one task."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, log1p, signum, when

from tallymill.operators.joins import broadcast_if_small, lookup_join
from tallymill.operators.ranking import MAX_GROUP_ROWS, with_running_total
from tallymill.sources.scratch import materialize_with_metrics

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

# Each band is 1% wide on a log scale, so fewer than 150,000 bands cover all doubles.
_BANDS_PER_LOG_UNIT = 100


def exact_quantiles(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    probabilities: Mapping[str, float] = QUARTILES,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return one row per group, with a quantile column for each entry in ``probabilities``.

    ``counts_df`` has one row per group and finite ``value``, with its ``count``, and is scanned
    several times. The quantile for probability p is at zero-based position p * (n - 1) in the
    sorted values, linearly interpolated between the two adjacent values.

    Values are first bucketed into narrow bands to find the few bands containing those positions.
    Only values in these bands are sorted, across multiple tasks if there are still many of them.
    """
    value = col("value")
    positions = {name: (col("_size") - 1) * p for name, p in probabilities.items()}
    band = floor(signum(value) * log1p(F.abs(value)) * _BANDS_PER_LOG_UNIT)
    banded_df = counts_df.withColumn("_band", band)
    band_keys = [*group_cols, "_band"]
    target_bands_df, size_stats = materialize_with_metrics(
        _find_quantile_bands(banded_df, group_cols, list(positions.values())),
        largest=F.max("_rows"),
        total=F.sum("_rows"),
    )
    candidates_df = lookup_join(
        banded_df, broadcast_if_small(target_bands_df.drop("_rows")), band_keys
    )
    cumulative_df = with_running_total(
        candidates_df,
        band_keys,
        [value],
        col("count"),
        "_within",
        max_group_rows,
        size_stats,
    )

    def value_at(position: Column) -> Column:
        return F.min(when(col("_start") + col("_within") > position, value))

    def interpolate(position: Column) -> Column:
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    return cumulative_df.groupBy(*group_cols).agg(
        *(interpolate(pos).alias(name) for name, pos in positions.items())
    )


def _find_quantile_bands(
    banded_df: DataFrame, group_cols: Sequence[str], positions: Sequence[Column]
) -> DataFrame:
    """Return the bands needed to interpolate ``positions``.

    Each band has its ``_start`` offset, its number of ``_rows`` and its group's ``_size``.
    """
    group_window = Window.partitionBy(*group_cols)
    cumulative_count = F.sum("_values").over(group_window.orderBy("_band"))
    bands_df = (
        banded_df.groupBy(*group_cols, "_band")
        .agg(F.sum("count").alias("_values"), count("*").alias("_rows"))
        .withColumns(
            {"_end": cumulative_count, "_size": F.sum("_values").over(group_window)}
        )
        .withColumn("_start", col("_end") - col("_values"))
    )
    overlap_conditions = (
        (ceil(pos) >= col("_start")) & (floor(pos) < col("_end")) for pos in positions
    )
    return bands_df.filter(reduce(operator.or_, overlap_conditions)).drop(
        "_values", "_end"
    )
