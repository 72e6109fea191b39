"""Outlier detection for trips far above the mean of their zone or month."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    greatest,
    isnotnull,
    lit,
    sqrt,
    try_element_at,
    when,
)

from tallymill.functions.numbers import is_finite, stddev_upper_bound
from tallymill.functions.times import month_key, month_start
from tallymill.operators.joins import with_group_stats
from tallymill.plans.trips.metrics import ZONE_COLUMN
from tallymill.plans.trips.validation import PICKUP_COLUMN, filter_valid_trips
from tallymill.sources.scratch import materialize

# A value must exceed its threshold by more than this, so rounding errors are not flagged.
TOLERANCE = 1e-6


def fare_outliers(trips: DataFrame, year: int, num_stddevs: float = 2) -> DataFrame:
    """Return valid trips with a fare over ``num_stddevs`` standard deviations above the zone mean."""
    fares = (
        filter_valid_trips(trips, year)
        .filter(isnotnull(ZONE_COLUMN))
        .select(ZONE_COLUMN, PICKUP_COLUMN, "fare_amount")
    )
    fare = col("fare_amount")
    fares_with_threshold = with_group_stats(
        fares, [ZONE_COLUMN], threshold=stddev_upper_bound(fare, num_stddevs)
    )
    return fares_with_threshold.filter(fare > col("threshold") + TOLERANCE)


def sigma_clip_distances(
    trips: DataFrame, year: int, num_stddevs: float = 3, max_iterations: int = 10
) -> DataFrame:
    """Compute the mean distance per month after iteratively sigma-clipping high outliers.

    Each iteration removes distances more than ``num_stddevs`` standard deviations above the mean
    of the remaining ones; ``rounds`` counts the iterations that removed any. The trips are
    scanned once to build a frequency table of distances, and each iteration collects one row per
    month (at most twelve) to the driver.
    """
    distance = col("trip_distance")
    frequency = col("count")
    distance_counts = materialize(
        filter_valid_trips(trips, year)
        .filter(is_finite(distance))
        .groupBy(month_start(col(PICKUP_COLUMN)).alias("month"), distance)
        .count()
        .select(month_key(col("month")).alias("pickup_month"), distance, frequency)
    )
    min_distances = dict(
        distance_counts.groupBy("pickup_month").agg(F.min(distance)).collect()
    )
    # Only high values are clipped, so one upper bound per month identifies the remaining trips.
    upper_bounds, rounds = dict.fromkeys(min_distances, math.inf), dict.fromkeys(
        min_distances, 0
    )

    threshold = _next_clip_threshold(
        _lookup_by_month(min_distances), num_stddevs
    ).alias("limit")
    unconverged_bounds = dict(upper_bounds)
    for _ in range(max_iterations):
        remaining_counts = distance_counts.filter(
            distance <= _lookup_by_month(unconverged_bounds)
        )
        monthly_stats = (
            remaining_counts.groupBy("pickup_month")
            .agg(threshold, F.max(distance))
            .collect()
        )
        unconverged_bounds = {
            month: bound
            for month, bound, max_distance in monthly_stats
            if max_distance > bound
        }
        if not unconverged_bounds:
            break
        upper_bounds |= unconverged_bounds
        rounds |= {month: rounds[month] + 1 for month in unconverged_bounds}

    is_inlier = distance <= _lookup_by_month(upper_bounds)
    inlier_count = F.sum(when(is_inlier, frequency))
    return distance_counts.groupBy("pickup_month").agg(
        _lookup_by_month(rounds).cast("int").alias("rounds"),
        inlier_count.alias("kept"),
        (F.sum(frequency) - inlier_count).alias("removed"),
        (F.sum(when(is_inlier, distance * frequency)) / inlier_count).alias(
            "avg_distance"
        ),
        F.max(when(is_inlier, distance)).alias("max_distance"),
    )


def _lookup_by_month(values_by_month: Mapping[str, float]) -> Column:
    """Look up the value for each row's ``pickup_month``, or null if the month is missing."""
    month_map = create_map(
        *(lit(item) for entry in values_by_month.items() for item in entry)
    )
    return try_element_at(month_map.cast("map<string,double>"), col("pickup_month"))


def _next_clip_threshold(min_distance: Column, num_stddevs: float) -> Column:
    """Build an aggregate that computes the outlier threshold from a month's distance counts."""
    frequency = col("count")
    # Shift by the minimum distance to avoid catastrophic cancellation in the variance.
    shifted = col("trip_distance") - min_distance
    mean = F.sum(shifted * frequency) / F.sum(frequency)
    variance = greatest(
        F.sum(shifted * shifted * frequency) / F.sum(frequency) - mean * mean, lit(0.0)
    )
    return F.min("trip_distance") + mean + num_stddevs * sqrt(variance) + TOLERANCE
