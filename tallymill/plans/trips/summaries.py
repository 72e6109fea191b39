"""Daily metrics updated incrementally per file, so that unchanged files are not reprocessed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, lit, when

from tallymill.plans.trips.files import list_files_by_month, read_month
from tallymill.plans.trips.metrics import pickup_date, additive_trip_aggregates
from tallymill.plans.trips.validation import is_valid
from tallymill.sources.files import fingerprint
from tallymill.sources.stored import StoredTable
from tallymill.sources.tables import create_local_table

_SUMMARY_SCHEMA = """
    file_month string, version string, pickup_date date, trips bigint, total_fare double,
    total_distance double"""


class MonthlySummaries:
    """Daily aggregates of each monthly file, keyed by ``file_month``.

    A file can contain late-arriving trips from earlier months, so a day's metrics are merged from
    several summaries. Each summary has a marker row with a null date, which records that the file
    was processed even if it had no valid trips.
    """

    def __init__(self, spark: SparkSession, base_dir: str, year: int):
        self.spark = spark
        self.year = year
        self.table = StoredTable(
            spark, f"{base_dir}/{year}", _SUMMARY_SCHEMA, ["file_month"]
        )

    def add(self, trips: DataFrame) -> None:
        """Upsert summaries for one or more complete files, replacing any previous ones."""
        self.table.upsert(self._summarise(trips))

    def add_new_files(self, input_dir: str) -> list[str]:
        """Summarise the new or changed monthly files in a directory and return their months.

        Each month is written separately, so an interrupted run resumes with the remaining months.
        """
        paths_by_month = list_files_by_month(self.spark, input_dir)
        if None in paths_by_month:
            raise ValueError(f"{paths_by_month[None][0]} is not named after a month")
        stored_versions = dict(
            self.table.read().select("file_month", "version").distinct().collect()
        )
        processed_months = []
        for month, paths in paths_by_month.items():
            version = " ".join(fingerprint(self.spark, path) for path in paths)
            if stored_versions.get(month) != version:
                marker_df = create_local_table(
                    self.spark, [(month,)], "file_month string"
                )
                summary = self._summarise(read_month(self.spark, paths, month))
                summary = summary.unionByName(marker_df, allowMissingColumns=True)
                self.table.upsert(summary.withColumn("version", lit(version)))
                processed_months.append(month)
        return processed_months

    def daily(self) -> DataFrame:
        """Return trip count, total fare, mean distance and number of source files per day."""
        return (
            self.table.read()
            .filter(isnotnull("pickup_date"))
            .groupBy("pickup_date")
            .agg(
                F.sum("trips").alias("trips"),
                F.sum("total_fare").alias("total_fare"),
                (F.sum("total_distance") / F.sum("trips")).alias("avg_distance"),
                count("*").alias("n_files"),
            )
        )

    def _summarise(self, trips: DataFrame) -> DataFrame:
        valid_pickup_date = when(is_valid(self.year), pickup_date()).alias(
            "pickup_date"
        )
        return trips.groupBy("file_month", valid_pickup_date).agg(
            *additive_trip_aggregates()
        )
