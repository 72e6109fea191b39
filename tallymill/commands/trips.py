"""Commands for processing a directory of monthly trip files."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.trips import jobs, metrics, outliers
from tallymill.plans.trips.files import read_trip_files
from tallymill.plans.trips.summaries import MonthlySummaries
from tallymill.plans.trips.validation import CHECKED_COLUMNS, filter_valid_trips

TripReport = Literal[
    "payment-mix",
    "top-fares",
    "fare-quartiles",
    "fare-outliers",
    "fare-model",
    "distances",
]


def trip_metrics(
    spark: SparkSession, trips: str, output: str, *, year: int
) -> DataFrame:
    """Write annual totals (JSON) and daily trip and fare metrics (CSV) from monthly trip files."""
    return jobs.write_year_metrics(spark, trips, output, year)


def trip_validate(
    spark: SparkSession, trips: str, output: str, *, year: int
) -> DataFrame:
    """Count valid and invalid trips per monthly file, and quarantine the invalid ones."""
    return jobs.quarantine_invalid(read_trip_files(spark, trips), output, year)


def trip_clean(
    spark: SparkSession,
    trips: str,
    output: str,
    *,
    year: int,
    checked: Sequence[str] = CHECKED_COLUMNS,
) -> DataFrame:
    """Write trips with no missing or negative --checked values, partitioned by pickup day."""
    return jobs.write_clean_trips_by_day(
        read_trip_files(spark, trips), output, year, checked
    )


def trip_merge(spark: SparkSession, trips: str, store: str, *, year: int) -> DataFrame:
    """Incrementally aggregate new or changed monthly trip files, then merge all summaries."""
    summaries = MonthlySummaries(spark, store, year)
    summaries.add_new_files(trips)
    return summaries.daily()


def trip_report(
    spark: SparkSession, trips: str, report: TripReport, *, year: int, top: int = 5
) -> DataFrame:
    """Run a report on a year's valid trips. --top is the number of fares listed per zone."""
    trips_df = read_trip_files(spark, trips)
    valid_df = filter_valid_trips(trips_df, year)
    builders = {
        "payment-mix": lambda: metrics.payment_mix(valid_df),
        "top-fares": lambda: metrics.top_fares(valid_df, top),
        "fare-quartiles": lambda: metrics.fare_quartiles(valid_df),
        "fare-outliers": lambda: outliers.fare_outliers(trips_df, year),
        "fare-model": lambda: metrics.fare_model(valid_df),
        "distances": lambda: outliers.sigma_clip_distances(trips_df, year),
    }
    return builders[report]()
