"""Validation rules for taxi trips."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallymill.functions.numbers import all_non_negative, finite, is_positive
from tallymill.functions.times import is_in_year, month_key, month_start

PICKUP_COLUMN = "tpep_pickup_datetime"
DROPOFF_COLUMN = "tpep_dropoff_datetime"

# Columns that strict cleaning requires to be non-null and non-negative.
CHECKED_COLUMNS = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
)


def is_valid(year: int) -> Column:
    """Return a predicate matching trips with a positive fare and a pickup in ``year``."""
    return is_positive(col("fare_amount")) & is_in_year(col(PICKUP_COLUMN), year)


def filter_valid_trips(trips: DataFrame, year: int) -> DataFrame:
    """Return the valid trips of ``year``, excluding refunds, free rides and out-of-range dates."""
    return trips.filter(is_valid(year))


def filter_strictly_clean_trips(
    trips: DataFrame, year: int, checked_columns: Sequence[str] = CHECKED_COLUMNS
) -> DataFrame:
    """Return trips that start and end in ``year`` and have no missing or negative checked values."""
    within_year = is_in_year(col(PICKUP_COLUMN), year) & is_in_year(
        col(DROPOFF_COLUMN), year
    )
    return trips.filter(within_year & all_non_negative(checked_columns))


def add_validation_outcome(trips: DataFrame, year: int) -> DataFrame:
    """Add an ``outcome`` column containing ``valid`` or the first validation failure reason."""
    fare = col("fare_amount")
    pickup = col(PICKUP_COLUMN)
    outcome = (
        when(finite(fare).isNull(), "fare_missing")
        .when(fare <= 0, "fare_not_positive")
        .when(pickup.isNull(), "pickup_missing")
        .when(~is_in_year(pickup, year), "pickup_outside_year")
        .otherwise("valid")
    )
    return trips.withColumn("outcome", outcome)


def count_outcomes(trips_with_outcome: DataFrame) -> DataFrame:
    """Count rows per file and outcome, and how many were picked up outside the file's month."""
    by_month = trips_with_outcome.groupBy(
        "file_month", "outcome", month_start(col(PICKUP_COLUMN)).alias("month")
    )
    is_other_month = month_key(col("month")) != col("file_month")
    return (
        by_month.count()
        .groupBy("file_month", "outcome")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(is_other_month, col("count")).otherwise(0)).alias("other_month"),
        )
    )
