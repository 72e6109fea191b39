from datetime import date, datetime

import pytest

from tallymill.plans.runlog import analysis
from tallymill.plans.runlog.lines import parse_lines, read_log_files
from tallymill.session import session_settings
from tallymill.sources.tables import SCHEMAS, create_local_table
from tests.support import assert_rows_equal

# Synthetic log. Dataset 1 has out-of-order timestamps and sparse line IDs.
LOG_LINES = [
    (1, 1, "2025-March-01-00-00-00, Finished, do_Load"),
    (10**6, 1, "2024-July-01-00-00-00,Finished,  do_Load "),
    (2 * 10**6, 1, "2024-July-02-00-00-00, Started, do_Extract"),
    (3 * 10**6, 1, "2024-July-02-00-00-09, Started, do_Extract"),
    (4 * 10**6, 1, "2024-July-32-00-00-00, Finished, do_Load"),
    (5 * 10**6, 1, "2024-July-02-00-00-05, Finished, do_Extract"),
    (2, 2, "2024-July-02-00-00-00, Finished, do_Load, again"),
    (3, 2, "2024-July-02-00-00-00,,"),
    (4, 2, ""),
]


@pytest.fixture
def log(spark):
    return create_local_table(spark, LOG_LINES, SCHEMAS["run_log"])


def test_line_ids_preserve_file_order_across_partitions(spark, tmp_path):
    files = {7: [f"line {number}" for number in range(3000)], 12: ["first", "", "last"]}
    for dataset_id, lines in files.items():
        (tmp_path / f"{dataset_id}.log").write_text("\n".join(lines))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        rows = sorted(read_log_files(spark, str(tmp_path)).collect())
    assert [row[1:] for row in rows] == [
        (d, line) for d, lines in files.items() for line in lines
    ]


def test_malformed_lines_are_flagged_and_empty_fields_are_not(log):
    assert_rows_equal(
        parse_lines(log).filter("dataset_id = 2 OR problem IS NOT NULL"),
        [
            (2, 2, None, None, None, "field_count"),
            (3, 2, datetime(2024, 7, 2), "", "", None),
            (4, 2, None, None, None, "field_count"),
            (4 * 10**6, 1, None, None, None, "bad_time"),
        ],
    )


@pytest.mark.parametrize("as_of, age", [(date(2024, 12, 31), 5), (date(2025, 1, 1), 6)])
def test_freshness_uses_last_load_in_file_order(log, as_of, age):
    expected = [
        (1, datetime(2024, 7, 1), age, age == 5, "2024-1"),
        (2, None, None, False, None),
    ]
    assert_rows_equal(analysis.compute_freshness(log, as_of), expected)


def test_run_resumes_at_first_unfinished_step(log):
    run_start = 3 * 10**6, datetime(2024, 7, 2, 0, 0, 9)
    expected = [(1, *run_start, "do_Transform"), (2, None, None, "do_Extract")]
    assert_rows_equal(analysis.restart_points(log), expected)


def test_start_event_pairs_only_with_next_event_of_same_step(log):
    durations = analysis.step_durations(log).select("line_id", "duration_seconds")
    assert_rows_equal(durations, [(2 * 10**6, None), (3 * 10**6, -4)])


def test_load_is_unfinished_without_later_finish_event(spark):
    statuses = {
        1: "Started",
        2: "Started Finished",
        3: "Finished Started",
        4: "Finished",
        5: "?",
    }
    events = (
        (dataset_id, status)
        for dataset_id in statuses
        for status in statuses[dataset_id].split()
    )
    lines = [
        (line_id, dataset_id, f"2024-July-02-00-00-00, {status}, do_Load")
        for line_id, (dataset_id, status) in enumerate(events)
    ]
    unfinished = analysis.find_unfinished_loads(
        create_local_table(spark, lines, SCHEMAS["run_log"])
    )
    assert_rows_equal(unfinished, [(1,), (3,)])
