import math
from datetime import date

import pytest

from tallymill.plans.gdp import history, wide
from tallymill.plans.gdp.store import GdpStore
from tallymill.sources.catalog import create_scratch_database
from tallymill.sources.tables import SCHEMAS, create_local_table
from tests.gdp_files import make_api_responses
from tests.support import assert_rows_equal, make_input_table

HISTORY_ROWS = [
    (1, "A", "2024-1", 1.0),
    (1, "Gone", "2024-1", 2.0),
    (2, "A", "2020", 3.0),
]
CURRENT_ROWS = [(1, 1, "A", 9.0), (1, 2, "A", None), (1, 3, "B", 4.0), (2, 1, "A", 5.0)]


@pytest.fixture
def empty_table(spark, tmp_path):
    return GdpStore(spark, str(tmp_path)).history


@pytest.fixture
def table(spark, empty_table):
    empty_table.replace(create_local_table(spark, HISTORY_ROWS, SCHEMAS["gdp_past"]))
    return empty_table


@pytest.fixture
def current(spark):
    return create_local_table(spark, CURRENT_ROWS, SCHEMAS["gdp_current"])


@pytest.fixture
def log(spark):
    log_lines = [
        (1, 1, "2024-May-01-00-00-00, Finished, do_Load"),
        (2, 2, "never loaded"),
    ]
    return create_local_table(spark, log_lines, SCHEMAS["run_log"])


@pytest.fixture
def files(spark):
    labels = {"A1": "A", "A2": "A", "A3": "A", "B1": "B", "X": "Only in the API"}
    series = {"A1": {"2020": 1}, "A2": {"2020": 0.125}, "A3": {}, "B1": {"2020": "n/a"}}
    series["X"] = {"2020": 7}
    return make_input_table(
        spark, "gdp_source_files", make_api_responses(1, labels, series)
    )


def test_archive_stale_is_idempotent(table, current, log):
    expected = [
        (1, "A", "2024-1", None, "updated"),
        (1, "B", "2024-1", 4.0, "inserted"),
        *((*row, "kept") for row in HISTORY_ROWS[1:]),
    ]
    assert_rows_equal(
        history.archive_stale(table, current, log, date(2025, 1, 15)), expected
    )
    history.archive_stale(table, current, log, date(2025, 1, 15))
    assert_rows_equal(table.read(), [row[:-1] for row in expected])


def test_archive_stale_creates_history_table_and_skips_fresh_datasets(
    empty_table, current, log
):
    assert_rows_equal(
        history.archive_stale(empty_table, current, log, date(2024, 10, 31)), []
    )
    assert empty_table.exists()


def test_missing_countries_are_added_once(table, current):
    existing_rows = [(1, "A", 1.0, False), (1, "Gone", 2.0, False)]
    for is_new in (True, False):
        result_df = history.add_missing_countries(table, current, "2024-1")
        assert_rows_equal(
            result_df, [*existing_rows, (1, "B", None, is_new), (2, "A", None, is_new)]
        )
    assert_rows_equal(
        table.read(),
        [*HISTORY_ROWS, (1, "B", "2024-1", None), (2, "A", "2024-1", None)],
    )


def test_missing_year_is_backfilled_once(table, current, files):
    backfilled = [(1, "A", 0.12), (1, "B", None), (1, "Gone", None)]
    for origin in ("backfilled", "stored"):
        expected = [(2, "A", 3.0, "stored"), *((*row, origin) for row in backfilled)]
        assert_rows_equal(
            history.get_or_backfill_period(table, current, files, "2020"), expected
        )
    assert_rows_equal(
        table.read(),
        [*HISTORY_ROWS, *((d, country, "2020", gdp) for d, country, gdp in backfilled)],
    )


def test_missing_half_year_falls_back_to_full_year(spark, table, current, files):
    period_rows = [(3, "C", "2020-2", 6.0), (3, "C", "2020", 7.0)]
    table.append(create_local_table(spark, period_rows, SCHEMAS["gdp_past"]))
    result_df = history.get_or_backfill_period(table, current, files, "2020-2").filter(
        "country IN ('A', 'C')"
    )
    expected = [
        (1, "A", 0.12, "backfilled"),
        (2, "A", 3.0, "stored"),
        (3, "C", 6.0, "stored"),
    ]
    assert_rows_equal(result_df, expected)


def test_empty_period_returns_current_rows_and_invalid_period_raises(
    table, current, files
):
    result_df = history.get_or_backfill_period(table, current, files, "")
    assert_rows_equal(
        result_df,
        [(dataset_id, *rest, "current") for dataset_id, _, *rest in CURRENT_ROWS],
    )
    with pytest.raises(ValueError, match="2020-3"):
        history.get_or_backfill_period(table, current, files, "2020-3")


def test_add_period_column_is_idempotent(spark, table):
    table_name = f"{create_scratch_database(spark, 'test')}.wide"
    wide.write_wide_table(table.read(), table_name, ["2024-1"])
    assert [wide.add_period_column(spark, table_name, "2024-2") for _ in range(2)] == [
        True,
        False,
    ]
    assert spark.table(table_name).columns == [
        "dataset_id",
        "country",
        "gdp_2024_1",
        "gdp_2024_2",
    ]
    expected = [(1, "A", 1.0, None), (1, "Gone", 2.0, None), (2, "A", None, None)]
    assert_rows_equal(spark.table(table_name), expected)


def test_release_changes_use_latest_valid_release(spark, current):
    history_rows = [
        (1, "A", "2024-1", math.nan),
        (1, "Gone", "2024-1", 2.0),
        (1, "B", "2023-2", 4.0),
        (1, "B", "2024-3", 4.0),
        (2, "A", "2025", 5.0),
        (3, "No current rows", "2024-1", 1.0),
    ]
    changes_df = history.release_changes(
        current, create_local_table(spark, history_rows, SCHEMAS["gdp_past"])
    )
    assert_rows_equal(
        changes_df.drop("dataset_id", "period_key"),
        [
            ("A", None, None, "same"),
            ("B", None, 4.0, "added"),
            ("Gone", 2.0, None, "removed"),
        ],
    )
