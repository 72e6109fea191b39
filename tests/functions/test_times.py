from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from tallymill.functions import periods, times
from tests.support import evaluate_column_function

# This local time falls in the daylight saving gap of the test session's time zone.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)


@pytest.mark.parametrize(
    "parse, readable, unreadable",
    [
        (
            times.parse_log_time,
            ["2024-March-10-02-30-00", "2024-mARCH-10-02-30-00"],
            [
                "2024-Mar-10-02-30-00",
                "2023-February-29-00-00-00",
                "2024-March-10-24-00-00",
                "2024-March-10-02-30-60",
                "2024-March-1-02-30-00",
                "0000-March-10-02-30-00",
                "2024-March-10-02-30-00\n",
            ],
        ),
        (
            times.parse_post_time,
            ["Sun Mar 10 02:30:00 UTC 2024", "Mon Mar 10 02:30:00 UTC 2024"],
            [
                "Sun Apr 31 02:30:00 UTC 2024",
                "Sun Mar 10 02:30:00 PDT 2024",
                "Sun Mar 10 02:3",
            ],
        ),
        (
            times.parse_iso_time,
            ["2024-03-10 02:30:00"],
            ["2024-03-10", "2024-02-30 00:00:00", "2024-03-10T02:30:00", "soon"],
        ),
    ],
)
def test_parsers_accept_only_valid_timestamps_in_expected_format(
    spark, parse, readable, unreadable
):
    assert set(evaluate_column_function(spark, parse, readable)) == {DST_GAP_TIME}
    assert set(evaluate_column_function(spark, parse, [*unreadable, "", None])) == {
        None
    }


def test_log_time_round_trip(spark):
    timestamps = [
        datetime(2024, month, month + 9, 23, 59, 59) for month in range(1, 13)
    ]
    assert (
        evaluate_column_function(
            spark, times.parse_log_time, map(times.format_log_time, timestamps)
        )
        == timestamps
    )


def test_seconds_between_ignores_daylight_saving(spark):
    start = lit("2024-03-10 01:00:00").cast("timestamp_ntz")
    end_times = [
        DST_GAP_TIME,
        datetime(2024, 3, 10, 4),
        datetime(2024, 3, 10, 0, 59, 59, 500_000),
    ]
    results = evaluate_column_function(
        spark, lambda end: times.seconds_between(start, end), end_times, "timestamp_ntz"
    )
    assert results == [5400, 10800, -0.5]


def test_is_in_year_uses_half_open_interval(spark):
    last_instant = datetime(2024, 12, 31, 23, 59, 59, 999_999)
    boundaries = [datetime(2024, 1, 1), last_instant, datetime(2025, 1, 1)]
    results = evaluate_column_function(
        spark, lambda ts: times.is_in_year(ts, 2024), boundaries, "timestamp_ntz"
    )
    assert results == [True, True, False]


def test_calendar_months_between_ignores_day_of_month(spark):
    end_dates = [date(2024, 6, 30), date(2024, 7, 1), date(2023, 12, 31)]
    start = lit(date(2024, 1, 31))
    results = evaluate_column_function(
        spark, lambda end: times.calendar_months_between(start, end), end_dates, "date"
    )
    assert results == [5, 6, -1]


def test_release_period_rolls_over_in_may_and_november(spark):
    dates = [date(2025, month, 1) for month in (4, 5, 10, 11)]
    results = evaluate_column_function(
        spark, periods.release_period, [*dates, None], "date"
    )
    assert results == ["2024-2", "2025-1", "2025-1", "2025-2", None]


def test_only_valid_period_keys_are_parsed(spark):
    keys = ["2020", "2020-2", "2020-3", "2020\n", "20-1", "２０２０"]
    assert evaluate_column_function(spark, periods.period_year, keys) == [
        2020,
        2020,
        None,
        None,
        None,
        None,
    ]
    assert evaluate_column_function(spark, periods.period_half, keys) == [
        None,
        2,
        None,
        None,
        None,
        None,
    ]
    for key in keys[2:]:
        with pytest.raises(ValueError):
            periods.validate_period_key(key)
