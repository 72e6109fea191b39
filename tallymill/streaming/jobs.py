"""Streaming versions of the batch jobs, built from the same transformations.

None of them uses a watermark, so late data is never dropped and a bad timestamp far in the
future cannot finalize a day prematurely.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallymill.functions.text import digest
from tallymill.operators.partitioning import deduplicate_within_batches
from tallymill.operators.ranking import get_latest_per_key
from tallymill.operators.tokens import StopList
from tallymill.plans.gdp import cleaning
from tallymill.plans.gdp.extracts import clean_extracts
from tallymill.plans.runlog.analysis import get_load_status
from tallymill.plans.trips.metrics import aggregate_daily_sums
from tallymill.plans.trips.validation import filter_valid_trips
from tallymill.plans.tweets.vocabulary import filter_polar_tweets, compute_term_counts
from tallymill.streaming.feed import (
    ROCKSDB_STATE_STORE_CONF,
    StreamConfig,
    StreamingTable,
)

_GDP_SCHEMA = """
    dataset_id bigint, country string, gdp_usd_billion double, saved_at timestamp_ntz,
    file_id bigint"""


def follow_trips(config: StreamConfig, year: int) -> StreamingTable:
    """Maintain daily trip counts and fare totals for the given year.

    The state holds one row per day, so a few partitions are enough regardless of input volume.
    """
    daily_df = aggregate_daily_sums(
        filter_valid_trips(config.read("taxi_trips"), year)
    ).drop("total_distance")
    config = replace(config, state_partitions=config.state_partitions or 4)
    return config.keep_aggregate(daily_df, "pickup_date")


def follow_run_log(config: StreamConfig) -> StreamingTable:
    """Maintain each dataset's latest completed load and its counts of loads and malformed lines."""
    status_df = get_load_status(config.read("run_log"))
    return config.keep_aggregate(
        status_df, "dataset_id", settings=ROCKSDB_STATE_STORE_CONF
    )


def follow_tweets(config: StreamConfig, stop_list: StopList) -> StreamingTable:
    """Maintain term counts per sentiment, deduplicating redelivered tweets.

    Duplicates can arrive at any time, so the state retains every tweet's ID, polarity and digest.
    """
    tweets_df = filter_polar_tweets(config.read("tweets")).select(
        "tweet_id", "polarity", "tweet_text"
    )
    hashed_df = deduplicate_within_batches(tweets_df).withColumn(
        "digest", digest(col("tweet_text"))
    )
    counts_df = compute_term_counts(
        hashed_df.dropDuplicates(["tweet_id", "polarity", "digest"]), stop_list
    )
    return config.keep_aggregate(
        counts_df, "sentiment", "term", settings=ROCKSDB_STATE_STORE_CONF
    )


def stream_gdp_extracts(config: StreamConfig) -> StreamingTable:
    """Maintain each country's GDP from its latest staged extract, and quarantine rejected rows.

    The table keeps the latest version per country regardless of write order, so late extracts and
    replayed batches cannot overwrite newer data. Batches therefore need no lookup of stored rows.
    Some batches also compact recent writes, which copies each row a logarithmic number of times.
    """
    key_cols = ["dataset_id", "country"]
    version_cols = ["saved_at", "file_id"]
    table = replace(config.table(_GDP_SCHEMA, *key_cols), newest_by=version_cols)
    quarantine_table = cleaning.get_quarantine_table(
        config.spark, f"{config.output_folder}/quarantine"
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        cleaned_df = clean_extracts(batch_df).persist()
        try:
            quarantine_table.upsert(cleaning.filter_rejected(cleaned_df))
            table.upsert(
                get_latest_per_key(
                    cleaning.filter_accepted(cleaned_df),
                    key_cols,
                    [*version_cols, "row_idx"],
                )
            )
        finally:
            cleaned_df.unpersist()

    return StreamingTable(
        table, config.start(config.read("gdp_source_files"), upsert_batch)
    )
