"""Commands that stream new Parquet files from a directory and maintain a table under OUTPUT."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.tweets import vocabulary
from tallymill.streaming import jobs
from tallymill.streaming.feed import StreamConfig


def follow_trips(
    spark: SparkSession,
    arrivals: str,
    output: str,
    *,
    year: int,
    interval: str | None = None,
) -> DataFrame:
    """Update the daily trip table from new files; with --interval, keep polling for more."""
    return jobs.follow_trips(
        StreamConfig(spark, arrivals, output, interval=interval), year
    ).wait()


def follow_tweets(
    spark: SparkSession,
    arrivals: str,
    output: str,
    *,
    stop_words: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the term counts from new tweets; with --interval, keep polling for more."""
    config = StreamConfig(spark, arrivals, output, interval=interval)
    return jobs.follow_tweets(
        config, vocabulary.read_stop_list(spark, stop_words)
    ).wait()


def follow_run_log(
    spark: SparkSession, arrivals: str, output: str, *, interval: str | None = None
) -> DataFrame:
    """Update each dataset's last load from new log rows; with --interval, keep polling for more."""
    return jobs.follow_run_log(
        StreamConfig(spark, arrivals, output, interval=interval)
    ).wait()


def follow_gdp(
    spark: SparkSession, arrivals: str, output: str, *, interval: str | None = None
) -> DataFrame:
    """Upsert newly staged GDP extracts into one table; with --interval, keep polling for more."""
    return jobs.stream_gdp_extracts(
        StreamConfig(spark, arrivals, output, interval=interval)
    ).wait()
