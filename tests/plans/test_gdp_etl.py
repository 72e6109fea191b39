import os
from datetime import date, datetime
from unittest.mock import patch

import pytest

from tallymill.plans.gdp import etl, queries, reports, update
from tallymill.plans.gdp.saved_files import read_source_files
from tallymill.plans.gdp.store import GdpStore
from tallymill.plans.gdp.store_sql import query_store, get_report_sql
from tallymill.plans.runlog.analysis import restart_points
from tallymill.plans.runlog.lines import parse_lines
from tallymill.plans.runlog.writer import RunLogger
from tallymill.sources.tables import SCHEMAS, create_local_table, read_table
from tests.gdp_files import gdp_page, region_page, make_file_record, make_staged_extract
from tests.support import assert_rows_equal, make_input_table

AS_OF_DATE = date(2031, 1, 15)

DIRTY_PAGE = gdp_page(("Île[1]", "1,015"), ("Bad", "~5"), ("", "7"), ("Gap", "—"))
FILES = [
    make_file_record(1, 1, "gdp_page", DIRTY_PAGE, day=5),
    make_file_record(2, 1, "gdp_page", gdp_page(("Older", "1")), day=4),
    make_file_record(3, 1, "gdp_page", gdp_page(("Failed", "1")), day=6, status=503),
    make_file_record(4, 1, "gdp_page", None, day=7),
    make_file_record(5, 2, "gdp_page", gdp_page(("Tied", "1"))),
    make_file_record(6, 2, "gdp_page", gdp_page(("Two", "2,000"))),
    make_file_record(7, 3, "gdp_page", gdp_page(("No fallback", "1"))),
    make_file_record(8, 3, "gdp_page", "<p>Moved</p>", day=2),
    make_file_record(9, 1, "region_page", region_page("North", "Île")),
    make_file_record(10, 2, "region_page", region_page("South", "Two")),
]
EXPECTED_LOADED_ROWS = [
    (1, 1, 1, "Île", 1.01),
    (1, 4, 1, "Gap", None),
    (2, 1, 6, "Two", 2.0),
]

EXISTING_ROWS = [
    (1, 1, "Old", 1.0),
    (1, 9, "Old too", 1.0),
    (2, 1, "Fresh", 2.0),
    (3, 1, "Kept", None),
]
EXPECTED_REFRESHED_ROWS = [
    (1, 1, "Île", 1.01, "reloaded"),
    (1, 4, "Gap", None, "reloaded"),
    (2, 1, "Fresh", 2.0, "fresh"),
    (3, 1, "Kept", None, "stale_kept"),
]


@pytest.fixture
def files(spark):
    return make_input_table(spark, "gdp_source_files", FILES)


@pytest.fixture
def store(spark, tmp_path):
    return GdpStore(spark, str(tmp_path))


@pytest.fixture
def filled_store(spark, store):
    log_lines = [
        (1, 1, "2030-July-31-23-59-59, Finished, do_Load"),
        (2, 2, "2030-August-01-00-00-00, Finished, do_Load"),
    ]
    store.log.replace(create_local_table(spark, log_lines, SCHEMAS["run_log"]))
    store.current.replace(
        create_local_table(spark, EXISTING_ROWS, SCHEMAS["gdp_current"])
    )
    return store


def test_run_is_idempotent(spark, store, files):
    store.regions.replace(
        create_local_table(spark, [(2, "Stored", "Two")], SCHEMAS["region_members"])
    )
    for _ in range(2):
        assert_rows_equal(etl.run(store, files), EXPECTED_LOADED_ROWS)
        assert_rows_equal(store.current.read(), EXPECTED_LOADED_ROWS)
        assert_rows_equal(
            store.regions.read(), [(1, "North", "Île"), (2, "Stored", "Two")]
        )
        assert_rows_equal(
            store.quarantine.read(),
            [(1, 1, 2, "Bad", "~5", "bad_number"), (1, 1, 3, None, "7", "no_country")],
        )

    log_lines = sorted(parse_lines(store.log.read()).collect())
    assert len({line.line_id for line in log_lines}) == len(log_lines)
    steps = ("do_Extract", "do_Transform", "do_Load")
    all_events = [
        (status, step) for step in steps for status in ("Started", "Finished")
    ]
    for dataset_id, events in ((1, all_events), (2, all_events), (3, all_events[:-1])):
        assert [
            (line.status, line.task)
            for line in log_lines
            if line.dataset_id == dataset_id
        ] == events * 2


def test_interrupted_run_resumes_from_staged_data(store, files):
    with patch.object(etl, "transform", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            etl.run(store, files)
    restart_df = restart_points(store.log.read()).select("resume_task")
    assert_rows_equal(restart_df.distinct(), [("do_Transform",)])
    assert_rows_equal(
        etl.run(store, files.limit(0), from_stage=True), EXPECTED_LOADED_ROWS
    )
    restart_df = restart_points(store.log.read()).select("dataset_id", "resume_task")
    assert_rows_equal(restart_df.filter("dataset_id < 3"), [(1, None), (2, None)])


def test_builds_reports_from_download_directory(spark, tmp_path):
    downloads = {
        "5/gdp_page/z.html": gdp_page(("Île", "100,000")),
        "5/gdp_page/a.html": gdp_page(("Île", "200,000")),
        "5/region_page/a.html": region_page("North", "Île"),
    }
    for mtime, (name, body) in enumerate(downloads.items(), start=1):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        # The last byte is intentionally invalid UTF-8.
        (tmp_path / name).write_bytes(body.encode() + b"\xff")
        os.utime(tmp_path / name, (mtime, mtime))
    files = read_source_files(spark, str(tmp_path))
    assert min(row.saved_at for row in files.collect()) == datetime(1970, 1, 1, 0, 0, 1)
    expected = [(5, "over_100", 1, "Île", 200.0), (5, "region_top5", 1, "North", 200.0)]
    assert_rows_equal(etl.build_report_from_pages(files), expected)


def test_extract_stages_raw_json_with_unescaped_unicode(store, files, tmp_path):
    with pytest.raises(FileNotFoundError):
        etl.run(store, files, from_stage=True)
    etl.extract(store, files)
    part_files = (tmp_path / "stage").glob("*/part-*.json")
    staged_json = "".join(path.read_text(encoding="utf-8") for path in part_files)
    assert '"country":"Île[1]","imf_forecast":"1,015"' in staged_json


def test_refresh_reloads_stale_datasets_once(filled_store, files):
    assert_rows_equal(
        etl.refresh(filled_store, files, AS_OF_DATE), EXPECTED_REFRESHED_ROWS
    )
    assert_rows_equal(filled_store.stage.read().select("dataset_id").distinct(), [(1,)])
    expected_on_rerun = [
        (*row, origin.replace("reloaded", "fresh"))
        for *row, origin in EXPECTED_REFRESHED_ROWS
    ]
    assert_rows_equal(etl.refresh(filled_store, files, AS_OF_DATE), expected_on_rerun)


def test_refresh_interrupted_during_load_preserves_existing_rows(filled_store, files):
    with patch.object(filled_store.current, "upsert", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            etl.refresh(filled_store, files, AS_OF_DATE)
    assert_rows_equal(filled_store.current.read().drop("file_id"), EXISTING_ROWS)
    assert_rows_equal(
        etl.refresh(filled_store, files, AS_OF_DATE), EXPECTED_REFRESHED_ROWS
    )


def test_refresh_preserves_previously_quarantined_rows(filled_store, files):
    for _ in range(2):
        etl.refresh(filled_store, files, AS_OF_DATE)
        assert_rows_equal(
            filled_store.quarantine.read().select("file_id", "row_idx"),
            [(1, 2), (1, 3)],
        )


def test_refresh_and_rank_populates_empty_store(store, files):
    expected = [
        (1, "region_top5", 1, "North", 1.01),
        (2, "region_top5", 1, "South", 2.0),
    ]
    assert_rows_equal(update.refresh_and_rank(store, files, AS_OF_DATE), expected)
    assert_rows_equal(store.history.read(), [])


def test_rows_from_unlogged_load_are_not_archived_under_previous_release(
    filled_store, files
):
    with patch.object(RunLogger, "finish", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            update.archive_and_refresh(filled_store, files, AS_OF_DATE)
    update.archive_and_refresh(filled_store, files, AS_OF_DATE)
    expected_history = [(1, "Old", "2030-1", 1.0), (1, "Old too", "2030-1", 1.0)]
    assert_rows_equal(filled_store.history.read(), expected_history)
    assert_rows_equal(
        filled_store.current.read().drop("file_id"),
        [row[:-1] for row in EXPECTED_REFRESHED_ROWS],
    )


@pytest.mark.parametrize("refreshes", [1, 2], ids=["some staged", "nothing staged"])
def test_run_from_stage_after_refresh_preserves_unstaged_datasets(
    filled_store, files, refreshes
):
    for _ in range(refreshes):
        etl.reload_stale(filled_store, files, AS_OF_DATE)
    current_df = etl.run(filled_store, files, from_stage=True)
    assert_rows_equal(
        current_df.drop("file_id"), [row[:-1] for row in EXPECTED_REFRESHED_ROWS]
    )
    assert_rows_equal(
        filled_store.quarantine.read().select("file_id", "row_idx"), [(1, 2), (1, 3)]
    )


def test_tables_are_unchanged_when_logging_load_start_fails(filled_store, files):
    with patch.object(filled_store.log, "append", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            etl.run(filled_store, files)
    assert_rows_equal(filled_store.current.read().drop("file_id"), EXISTING_ROWS)
    assert not filled_store.regions.exists()


def test_latest_extract_overwrites_only_its_own_dataset(spark, filled_store):
    extracts = [
        make_file_record(
            1,
            2,
            "staged_json",
            make_staged_extract(("New", "3,000"), ("Bad", "?")),
            2,
            None,
        ),
        make_file_record(2, 2, "staged_json", make_staged_extract(("Older", "1"))),
        make_file_record(3, 2, "staged_json", None, day=3),
        make_file_record(
            4, 3, "staged_json", make_staged_extract(("No fallback", "1"))
        ),
        make_file_record(
            5, 3, "staged_json", make_staged_extract(("Cut off", "1"))[:-1]
        ),
    ]
    expected = [(*row[:2], None, *row[2:]) for row in EXISTING_ROWS if row[0] != 2]
    for _ in range(2):
        current_df = etl.load_extracts(
            filled_store, make_input_table(spark, "gdp_source_files", extracts)
        )
        assert_rows_equal(current_df, [*expected, (2, 1, 1, "New", 3.0)])
    assert_rows_equal(
        filled_store.quarantine.read(), [(2, 1, 2, "Bad", "?", "bad_number")]
    )
    log_lines = sorted(
        parse_lines(filled_store.log.read()).filter("dataset_id = 2").collect()
    )
    events = [
        (status, step)
        for step in ("do_Transform", "do_Load")
        for status in ("Started", "Finished")
    ]
    assert [(line.status, line.task) for line in log_lines[1:]] == events * 2


def test_query_store_reads_current_rows(spark, store):
    gdp_rows = [
        (1, 1, "A", 100.0),
        (1, 2, "B", 100.01),
        (1, 3, "C", None),
        (1, 4, "D", 200.0),
    ]
    members = [("Tie", "A"), ("Tie", "B"), ("Tie", "C"), ("Gap", "C"), ("None", "a")]
    members += [("Six", "D")] * 4 + [("Six", "A")] * 2
    store.current.replace(
        create_local_table(spark, [(1, 1, "A", 999.0)], SCHEMAS["gdp_current"])
    )
    store.current.upsert(create_local_table(spark, gdp_rows, SCHEMAS["gdp_current"]))
    store.regions.append(
        create_local_table(spark, [(1, *m) for m in members], SCHEMAS["region_members"])
    )
    averages_df = query_store(store, get_report_sql("region_top5_average"))
    assert_rows_equal(
        averages_df, [(1, "Tie", 100.01), (1, "Gap", None), (1, "Six", 180.0)]
    )
    large_economies = query_store(store, get_report_sql("economies_over_100")).collect()
    assert large_economies == [(1, "D", 200.0), (1, "B", 100.01)]
    assert query_store(
        store, "SELECT * FROM gdp_past WHERE country = :c", {"c": "A"}
    ).isEmpty()


def test_sql_report_matches_dataframe_report(spark, small_data_dir, tmp_path):
    store = GdpStore(spark, str(tmp_path), start_from=small_data_dir)
    current_df = etl.run(store, read_table(spark, small_data_dir, "gdp_source_files"))
    expected_df = reports.region_averages(current_df, store.regions.read())
    result_df = queries.gdp_store_sql_job(spark, small_data_dir)
    assert_rows_equal(result_df, expected_df.select(*result_df.columns).collect())
