"""Compare the web page queries against brute-force reference implementations on the sample tables."""

from datetime import datetime

import pytest

from tallymill.plans.gdp import queries
from tests import brute_force
from tests.support import assert_rows_equal, read_table_records


@pytest.fixture
def files(data_dir):
    return read_table_records(data_dir, "gdp_source_files")


def test_page_rows_match_reference(spark, data_dir, files):
    expected = [
        (page["file_id"], row_idx, *cells)
        for page in brute_force.filter_downloads(files, "gdp_page")
        for row_idx, cells in enumerate(brute_force.parse_page_rows(page["body"]))
    ]
    assert_rows_equal(queries.gdp_page_rows(spark, data_dir), expected)


def test_region_members_match_reference(spark, data_dir, files):
    expected = [
        (page["file_id"], *member)
        for page in brute_force.filter_downloads(files, "region_page")
        for member in brute_force.parse_page_members(page["body"])
    ]
    assert_rows_equal(queries.region_page_members(spark, data_dir), expected)


def test_etl_job_matches_reference(spark, data_dir, files):
    assert_rows_equal(
        queries.gdp_etl_job(spark, data_dir), brute_force.compute_loaded_rows(files)
    )


def test_report_job_matches_reference(spark, data_dir, files):
    assert_rows_equal(
        queries.gdp_report_job(spark, data_dir), brute_force.compute_gdp_reports(files)
    )


def compute_expected_refreshed_rows(data_dir, files):
    last_load_times = {}
    for line in sorted(
        read_table_records(data_dir, "run_log"), key=lambda line: line["line_id"]
    ):
        timestamp, *event = (field.strip(" ") for field in line["log_line"].split(","))
        if event == ["Finished", "do_Load"]:
            try:
                last_load_times[line["dataset_id"]] = datetime.strptime(
                    timestamp, "%Y-%B-%d-%H-%M-%S"
                )
            except ValueError:
                continue
    fresh_ids = {
        dataset_id
        for dataset_id, loaded_at in last_load_times.items()
        if loaded_at >= datetime(2024, 8, 1)
    }
    expected = [
        (dataset_id, row_idx, country, gdp_billions, "reloaded")
        for dataset_id, row_idx, _, country, gdp_billions in brute_force.compute_loaded_rows(
            files
        )
        if dataset_id not in fresh_ids
    ]
    reloaded_ids = {row[0] for row in expected}
    expected += [
        (*row.values(), "fresh" if row["dataset_id"] in fresh_ids else "stale_kept")
        for row in read_table_records(data_dir, "gdp_current")
        if row["dataset_id"] not in reloaded_ids
    ]
    return expected


def compute_expected_members(data_dir, files):
    existing_rows = [
        tuple(row.values()) for row in read_table_records(data_dir, "region_members")
    ]
    existing_ids = {dataset_id for dataset_id, _, _ in existing_rows}
    return existing_rows + [
        row
        for row in brute_force.extract_region_members(files)
        if row[0] not in existing_ids
    ]


def test_refresh_job_matches_reference(spark, data_dir, files):
    assert_rows_equal(
        queries.gdp_refresh_job(spark, data_dir),
        compute_expected_refreshed_rows(data_dir, files),
    )


def test_update_job_rankings_match_reference(spark, data_dir, files):
    economies = [
        (dataset_id, *values)
        for dataset_id, _, *values, _ in compute_expected_refreshed_rows(
            data_dir, files
        )
    ]
    expected = brute_force.compute_rankings(
        economies, compute_expected_members(data_dir, files)
    )
    assert_rows_equal(queries.gdp_update_job(spark, data_dir), expected)


def test_period_report_job_rankings_match_reference(spark, data_dir, files):
    economies = [row[:3] for row in queries.gdp_backfill_job(spark, data_dir).collect()]
    expected = brute_force.compute_rankings(
        economies, compute_expected_members(data_dir, files)
    )
    assert_rows_equal(queries.gdp_period_report_job(spark, data_dir), expected)
