"""Streaming job tests. Jobs restart between input batches, which also tests checkpoint recovery."""

from datetime import date, datetime
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tallymill.operators.tokens import StopList
from tallymill.plans.gdp.cleaning import get_quarantine_table
from tallymill.sources.stored import StoredTable
from tallymill.sources.tables import create_local_table
from tallymill.streaming import jobs
from tallymill.streaming.feed import StreamConfig
from tests.gdp_files import make_file_record, make_staged_extract
from tests.support import assert_rows_equal, make_input_table


@pytest.fixture
def feed(spark, tmp_path):
    return StreamConfig(
        spark, str(tmp_path / "arrivals"), str(tmp_path / "output"), files_per_batch=1
    )


def append_input_rows(config, table_name, *rows):
    make_input_table(config.spark, table_name, rows).coalesce(1).write.mode(
        "append"
    ).parquet(config.input_folder)


def crash_before_checkpoint_commit(start_job):
    """Run a job that fails after writing a micro-batch but before committing its checkpoint."""
    original_upsert = StoredTable.upsert

    def upsert_then_fail(table, df):
        original_upsert(table, df)
        raise InterruptedError("stopped")

    with patch.object(StoredTable, "upsert", upsert_then_fail):
        with pytest.raises(StreamingQueryException, match="stopped"):
            start_job().wait()


def make_trip(pickup, fare):
    return {"tpep_pickup_datetime": pickup, "fare_amount": fare}


def test_late_trips_update_their_pickup_date_and_batch_replay_is_idempotent(feed):
    first_day = datetime(2024, 1, 1)
    last_day = datetime(2024, 12, 31)
    append_input_rows(
        feed,
        "taxi_trips",
        make_trip(first_day, 1.0),
        make_trip(last_day, 2.0),
        make_trip(datetime(2099, 1, 1), 4.0),
    )
    jobs.follow_trips(feed, 2024).wait()
    append_input_rows(
        feed,
        "taxi_trips",
        make_trip(first_day, 8.0),
        make_trip(first_day, 8.0),
        make_trip(first_day, -8.0),
    )
    crash_before_checkpoint_commit(lambda: jobs.follow_trips(feed, 2024))
    expected = [(date(2024, 1, 1), 3, 17.0), (date(2024, 12, 31), 1, 2.0)]
    assert_rows_equal(jobs.follow_trips(feed, 2024).wait(), expected)


def test_running_job_updates_table_after_each_micro_batch(spark, feed):
    append_input_rows(feed, "taxi_trips")
    interval_config = StreamConfig(
        spark, feed.input_folder, feed.output_folder, interval="100 milliseconds"
    )
    job = jobs.follow_trips(interval_config, 2024)
    try:
        for trip_count in (1, 2):
            append_input_rows(feed, "taxi_trips", make_trip(datetime(2024, 5, 5), 1.0))
            job.query.processAllAvailable()
            assert_rows_equal(
                job.table.read(), [(date(2024, 5, 5), trip_count, float(trip_count))]
            )
    finally:
        job.query.stop()


def test_deduplicates_redelivered_tweets_but_counts_modified_ones(spark, feed):
    def make_tweet(polarity, text):
        return {"tweet_id": 1, "polarity": polarity, "tweet_text": text}

    stop_list = StopList(
        create_local_table(spark, [("the",)], "word string"), fold_case=True
    )
    # These tweets are synthetic test data.
    append_input_rows(
        feed,
        "tweets",
        make_tweet(4, "The sun"),
        make_tweet(4, "The sun"),
        make_tweet(4, None),
    )
    assert_rows_equal(
        jobs.follow_tweets(feed, stop_list).wait(), [("positive", "sun", 1)]
    )
    append_input_rows(
        feed,
        "tweets",
        make_tweet(4, "The sun"),
        make_tweet(0, "The sun"),
        make_tweet(4, "Sun!"),
    )
    crash_before_checkpoint_commit(lambda: jobs.follow_tweets(feed, stop_list))
    expected = [("positive", "sun", 2), ("negative", "sun", 1)]
    assert_rows_equal(jobs.follow_tweets(feed, stop_list).wait(), expected)


def test_latest_load_is_selected_by_line_id_not_arrival_order(feed):
    def make_log_line(line_id, dataset_id, text):
        return {"line_id": line_id, "dataset_id": dataset_id, "log_line": text}

    append_input_rows(
        feed,
        "run_log",
        make_log_line(9, 1, "2024-May-01-00-00-00, Finished, do_Load"),
        make_log_line(8, 2, ""),
    )
    jobs.follow_run_log(feed).wait()
    append_input_rows(
        feed,
        "run_log",
        make_log_line(1, 1, "2025-May-01-00-00-00, Finished, do_Load"),
        make_log_line(2, 1, "?"),
    )
    expected = [(1, 2, 1, 9, datetime(2024, 5, 1)), (2, 0, 1, None, None)]
    assert_rows_equal(jobs.follow_run_log(feed).wait(), expected)


def test_late_arriving_extract_does_not_overwrite_newer_data(spark, feed):
    def append_extract(file_id, day, *rows):
        body = make_staged_extract(*rows)
        append_input_rows(
            feed,
            "gdp_source_files",
            make_file_record(file_id, 1, "staged_json", body, day),
        )

    append_extract(1, 5, ("A", "1,000"), ("A", "2,000"), ("B", "3,000"), ("Bad", "?"))
    crash_before_checkpoint_commit(lambda: jobs.stream_gdp_extracts(feed))
    append_extract(2, 1, ("A", "9,000"), ("C", "4,000"))
    append_extract(3, 5, ("B", "—"), ("A", None))
    assert_rows_equal(
        jobs.stream_gdp_extracts(feed)
        .wait()
        .select("country", "gdp_usd_billion", "file_id"),
        [("A", 2.0, 1), ("B", None, 3), ("C", 4.0, 2)],
    )
    quarantined_df = get_quarantine_table(
        spark, f"{feed.output_folder}/quarantine"
    ).read()
    reasons_df = quarantined_df.select("file_id", "reject_reason")
    assert_rows_equal(reasons_df, [(1, "bad_number"), (3, "no_value")])


@pytest.mark.parametrize("different_words", [2, 20_000])
def test_tweet_stream_supports_small_and_large_stop_lists(spark, feed, different_words):
    stop_words_df = spark.range(20_000).selectExpr(
        f"concat('w', id % {different_words}) AS word"
    )
    # These tweets are synthetic test data.
    texts = ["W1 sun w0 sun", "W1 sun w0 sun", "www w1 link rain", "w0", "", None]
    tweets = (
        {"tweet_id": n, "polarity": 4, "tweet_text": text}
        for n, text in enumerate(texts)
    )
    append_input_rows(feed, "tweets", *tweets)
    counts_df = jobs.follow_tweets(feed, StopList(stop_words_df, fold_case=True)).wait()
    assert_rows_equal(counts_df, [("positive", "sun", 4), ("positive", "rain", 1)])
