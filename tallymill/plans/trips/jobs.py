"""Idempotent trip jobs that write their results to files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallymill.plans.trips import metrics, validation
from tallymill.plans.trips.files import read_trip_files
from tallymill.sources.files import create_writer
from tallymill.sources.scratch import materialize
from tallymill.sources.stored import StoredTable
from tallymill.sources.tables import SCHEMAS
from tallymill.sources.text_files import write_csv_report, write_json_report

DAILY_SCHEMA = "pickup_date date, trips bigint, total_fare double"

# Maps column names to their keys in the totals JSON report.
TOTALS_KEYS = {
    "trips": "Total trips",
    "total_fare": "Total fare",
    "avg_distance": "Avg trip distance",
}


def write_year_metrics(
    spark: SparkSession, input_dir: str, output_dir: str, year: int
) -> DataFrame:
    """Aggregate monthly files into ``totals`` (JSON) and ``daily`` (CSV); return the daily rows.

    The trips are scanned once. Both outputs derive from the daily aggregates (at most 366 rows).
    """
    trips = validation.filter_valid_trips(read_trip_files(spark, input_dir), year)
    daily_sums = materialize(metrics.aggregate_daily_sums(trips))
    totals = metrics.totals(daily_sums).withColumnsRenamed(TOTALS_KEYS)
    write_json_report(totals, f"{output_dir}/totals")
    write_csv_report(
        daily_sums.drop("total_distance"), f"{output_dir}/daily", ["pickup_date"]
    )
    return spark.read.csv(f"{output_dir}/daily", DAILY_SCHEMA)


def get_quarantine_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the table of invalid trips, with all source columns and the validation outcome."""
    schema = f"{SCHEMAS['taxi_trips']}, outcome string"
    return StoredTable(spark, f"{output_dir}/quarantine", schema)


def quarantine_invalid(trips: DataFrame, output_dir: str, year: int) -> DataFrame:
    """Write invalid trips to ``quarantine`` and return row counts per file and outcome."""
    trips_with_outcome = validation.add_validation_outcome(trips, year)
    invalid_trips = trips_with_outcome.filter(col("outcome") != "valid")
    get_quarantine_table(trips.sparkSession, output_dir).replace(invalid_trips)
    return validation.count_outcomes(trips_with_outcome)


def write_clean_trips_by_day(
    trips: DataFrame,
    output_dir: str,
    year: int,
    checked_columns: Sequence[str] = validation.CHECKED_COLUMNS,
) -> DataFrame:
    """Write strictly cleaned trips to ``trips``, partitioned by pickup date; return daily totals.

    The rebalance hint yields one file for a typical day and splits days too large for one task.
    """
    path = f"{output_dir}/trips"
    clean_trips = validation.filter_strictly_clean_trips(
        trips, year, checked_columns
    ).select("*", metrics.pickup_date())
    writer = create_writer(
        clean_trips.hint("rebalance", "pickup_date"), path, replace=True
    )
    writer.save(
        format="parquet", partitionBy="pickup_date", partitionOverwriteMode="static"
    )
    stored_trips = trips.sparkSession.read.schema(clean_trips.schema).parquet(path)
    return stored_trips.groupBy("pickup_date").agg(
        count("*").alias("trips"),
        F.sum("trip_distance").alias("total_distance"),
        F.sum("total_amount").alias("total_charged"),
    )
