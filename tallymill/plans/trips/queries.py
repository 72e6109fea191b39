"""Reports and jobs over the ``taxi_trips`` table in a data directory, for the year 2024.

A trip is valid if its fare is finite and positive and its pickup falls within the year. Trips
have no unique key, so identical rows are not deduplicated.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.trips import jobs, metrics, outliers
from tallymill.plans.trips.validation import filter_valid_trips
from tallymill.sources.scratch import make_scratch_path
from tallymill.sources.tables import read_table, get_table_path

YEAR = 2024


def trip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, total fare and mean distance of the year's valid trips.

    Returns one row of ``trips``, ``total_fare`` and ``avg_distance``, all zero if there are no
    trips. Distances are not validated: a missing one is treated as zero and its trip still counts.
    """
    return metrics.totals(
        _read_valid_trips(spark, data_dir).agg(*metrics.additive_trip_aggregates())
    )


def trip_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count, total fare and total distance per day, ordered by date.

    Columns: ``pickup_date``, ``trips``, ``total_fare``, ``total_distance``. Trips are grouped by
    pickup date, regardless of their source file. Days without a valid trip are omitted.
    """
    return metrics.aggregate_daily_sums(_read_valid_trips(spark, data_dir)).orderBy(
        "pickup_date"
    )


def trip_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the yearly totals and daily metrics, then read the daily metrics back.

    The totals are written as one JSON object and the daily metrics as one headerless CSV file, so
    both can be consumed without Spark. Returns ``pickup_date``, ``trips`` and ``total_fare``.
    """
    output_dir = make_scratch_path(spark, "trip_metrics")
    return jobs.write_year_metrics(
        spark, get_table_path(data_dir, "taxi_trips"), output_dir, YEAR
    )


def trip_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the validation outcomes of each monthly file and quarantine the invalid trips.

    Returns one row per ``file_month`` and ``outcome``, with ``n_rows`` and ``other_month``, the
    number of rows picked up outside the file's month. The counts reconcile with the input, so no
    row is silently dropped.
    """
    output_dir = make_scratch_path(spark, "trip_validation")
    return jobs.quarantine_invalid(_read_trips(spark, data_dir), output_dir, YEAR)


def trip_clean_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write strictly cleaned trips partitioned by pickup date, and aggregate each partition.

    Partitioning by date enables partition pruning in downstream jobs. Returns
    ``pickup_date``, ``trips``, ``total_distance`` and ``total_charged``.
    """
    output_dir = make_scratch_path(spark, "clean_trips")
    return jobs.write_clean_trips_by_day(_read_trips(spark, data_dir), output_dir, YEAR)


def trip_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count and total fare per month and payment method.

    Columns: ``pickup_month``, ``payment``, ``trips``, ``total_fare``, ``trip_share``. Unmapped
    payment codes are dropped first, so each month's shares sum to 1.
    """
    return metrics.payment_mix(_read_valid_trips(spark, data_dir))


def trip_zone_top5_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest fares per pickup zone and their mean.

    Flat fares often tie, in which case the earlier pickup gets the lower ``rank_no``. ``top5_avg``
    is repeated on every row of its zone. Trips with a null zone are excluded.
    """
    return metrics.top_fares(_read_valid_trips(spark, data_dir), 5)


def trip_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose fare is more than two standard deviations above their zone's mean.

    Fares vary so much by zone that a global threshold would flag only airport trips. Each row
    has the zone, pickup time, fare and the zone's ``threshold``.
    """
    return outliers.fare_outliers(_read_trips(spark, data_dir), YEAR)


def trip_distance_sigma_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean trip distance per month, excluding outlier meter readings.

    One extreme reading can inflate the standard deviation enough to mask the next, so three-sigma
    clipping is applied up to ten times. Each ``pickup_month`` has the ``kept`` and ``removed``
    trip counts, and the ``avg_distance`` and ``max_distance`` of the kept trips.
    """
    return outliers.sigma_clip_distances(_read_trips(spark, data_dir), YEAR)


def trip_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the base fare and the per-mile and per-minute rates by linear regression.

    Returns one row: ``trips``, ``intercept``, ``per_mile``, ``per_minute`` and ``rmse``. The
    least-squares fit uses trips of up to 100 miles and 180 minutes.
    """
    return metrics.fare_model(_read_valid_trips(spark, data_dir))


def approx_trip_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate fare quartiles per pickup zone.

    ``trips``, ``min_fare`` and ``max_fare`` are exact. ``q1``, ``q2`` and ``q3`` come from a
    quantile sketch, with a rank error of at most about 0.4% of the zone's trips.
    """
    return metrics.fare_quartiles(_read_valid_trips(spark, data_dir))


def _read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_trips")


def _read_valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_trips(_read_trips(spark, data_dir), YEAR)
