"""Metrics computed over validated trips."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lit,
    try_divide,
    window,
)

from tallymill.functions.numbers import finite
from tallymill.functions.times import month_key, month_start, seconds_between
from tallymill.operators.correlation import fit_two_predictor_ols
from tallymill.operators.partitioning import with_pushdown_barrier
from tallymill.operators.ranking import top_n_per_group
from tallymill.operators.sketches import approx_quantiles
from tallymill.plans.trips.validation import DROPOFF_COLUMN, PICKUP_COLUMN
from tallymill.sources.tables import create_local_table

ZONE_COLUMN = "pulocationid"

# Maps the payment type codes recorded by the meters to payment method names.
PAYMENT_NAMES = {1: "card", 2: "cash", 3: "no_charge", 4: "dispute"}


def pickup_date() -> Column:
    """Return the pickup date, which determines the day a trip is attributed to."""
    return col(PICKUP_COLUMN).cast("date").alias("pickup_date")


def additive_trip_aggregates() -> list[Column]:
    """Return aggregates that can be rolled up: trip count, total fare and total finite distance."""
    distance = coalesce(finite(col("trip_distance")), lit(0.0))
    return [
        count("*").alias("trips"),
        F.sum("fare_amount").alias("total_fare"),
        F.sum(distance).alias("total_distance"),
    ]


def aggregate_daily_sums(trips: DataFrame) -> DataFrame:
    """Compute ``additive_trip_aggregates`` per pickup date. Also supports streaming input."""
    # The window start is computed arithmetically, which is much cheaper per row than a date cast.
    daily_sums = trips.groupBy(
        window(PICKUP_COLUMN, "1 day").start.alias("pickup_date")
    ).agg(*additive_trip_aggregates())
    return daily_sums.withColumn("pickup_date", col("pickup_date").cast("date"))


def totals(partial_sums: DataFrame) -> DataFrame:
    """Roll up ``additive_trip_aggregates`` rows into trip count, total fare and mean distance.

    All values are zero if there are no trips.
    """
    return partial_sums.agg(
        F.sum("trips").alias("trips"),
        F.sum("total_fare").alias("total_fare"),
        try_divide(F.sum("total_distance"), F.sum("trips")).alias("avg_distance"),
    ).fillna(0)


def payment_mix(
    trips: DataFrame, payment_names: Mapping[int, str] = PAYMENT_NAMES
) -> DataFrame:
    """Compute trip count, total fare and share of trips per month and payment method.

    Trips with an unmapped payment code are dropped. The lookup table is joined after aggregation.
    """
    payment_lookup = create_local_table(
        trips.sparkSession, payment_names.items(), "payment_type bigint, payment string"
    )
    sums_by_code = (
        trips.filter(col("payment_type").isin(list(payment_names)))
        .groupBy(month_start(col(PICKUP_COLUMN)).alias("month"), "payment_type")
        .agg(*additive_trip_aggregates())
    )
    monthly_trip_count = F.sum("trips").over(Window.partitionBy("pickup_month"))
    return (
        sums_by_code.join(payment_lookup, "payment_type")
        .groupBy(month_key(col("month")).alias("pickup_month"), "payment")
        .agg(F.sum("trips").alias("trips"), F.sum("total_fare").alias("total_fare"))
        .withColumn("trip_share", col("trips") / monthly_trip_count)
    )


def top_fares(trips: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` fares per pickup zone and their mean; ties go to the earliest pickup."""
    fares = trips.filter(isnotnull(ZONE_COLUMN)).select(
        ZONE_COLUMN, "fare_amount", PICKUP_COLUMN
    )
    ranked_fares = top_n_per_group(
        fares, [ZONE_COLUMN], [desc("fare_amount"), PICKUP_COLUMN], n
    )
    mean_fare = avg("fare_amount").over(Window.partitionBy(ZONE_COLUMN))
    return ranked_fares.select(
        ZONE_COLUMN,
        "rank_no",
        "fare_amount",
        PICKUP_COLUMN,
        mean_fare.alias(f"top{n}_avg"),
    )


def fare_quartiles(trips: DataFrame) -> DataFrame:
    """Compute trip count, min and max fare, and approximate fare quartiles per pickup zone."""
    quartiles = approx_quantiles(
        trips.filter(isnotnull(ZONE_COLUMN)), [ZONE_COLUMN], "fare_amount"
    )
    column_renames = {"n": "trips", "min_value": "min_fare", "max_value": "max_fare"}
    return quartiles.withColumnsRenamed(column_renames)


def fare_model(
    trips: DataFrame, max_miles: float = 100, max_minutes: float = 180
) -> DataFrame:
    """Fit a linear regression of fare on miles and minutes, using only plausible trips."""
    miles = col("trip_distance")
    minutes = col("minutes")
    seconds = seconds_between(col(PICKUP_COLUMN), col(DROPOFF_COLUMN)).cast("double")
    plausible_trips = with_pushdown_barrier(trips, minutes=seconds / 60).filter(
        (miles > 0) & (miles <= max_miles) & (minutes > 0) & (minutes <= max_minutes)
    )
    fit = fit_two_predictor_ols(
        plausible_trips, "fare_amount", "trip_distance", "minutes"
    )
    column_renames = {
        "n": "trips",
        "first_slope": "per_mile",
        "second_slope": "per_minute",
    }
    return fit.withColumnsRenamed(column_renames)
