import math

import pytest
from pyspark.sql.functions import lit

from tallymill.plans.gdp import api, extracts, reports
from tallymill.sources.tables import SCHEMAS, create_local_table
from tests.gdp_files import make_api_responses, make_file_record, make_staged_extract
from tests.support import assert_rows_equal, make_input_table


def tables(spark, values, members):
    economies = [(1, row_idx, *row) for row_idx, row in enumerate(values)]
    return (
        create_local_table(spark, economies, SCHEMAS["gdp_current"]),
        create_local_table(
            spark, [(1, "R", name) for name in members], SCHEMAS["region_members"]
        ),
    )


def test_large_economies_includes_exactly_100_but_does_not_flag_it_as_over(spark):
    values = zip("abcdef", [99.99, 100.0, 100.01, math.inf, math.nan, None])
    report = reports.large_economies(tables(spark, values, "")[0])
    assert_rows_equal(report, [(1, 1, "c", 100.01, True), (1, 2, "b", 100.0, False)])


@pytest.mark.parametrize(
    "values, members, expected",
    [
        ([("a", 30.0), ("b", 10.0), ("c", math.nan)], "abcz", (3, 20.0, 13.33)),
        ([("a", None)], "a", (1, None, 0.0)),
        ([("a", 9.0), ("a", 1.0), ("b", 2.0), ("c", None)], "aaabc", (5, 6.0, 6.0)),
    ],
)
def test_region_averages_with_missing_values_skipped_and_zero_filled(
    spark, values, members, expected
):
    assert_rows_equal(
        reports.region_averages(*tables(spark, values, members)), [(1, "R", *expected)]
    )


def test_combined_report_ranks_missing_value_as_zero_above_negative_value(spark):
    values = zip("abcdef", [0.01, 0.01, 0.01, 0.02, -9.0, None])
    report = reports.build_combined_report(*tables(spark, values, "abcdef"))
    assert_rows_equal(report, [(1, "region_top5", 1, "R", 0.01)])


def test_duplicate_join_keys_on_both_sides_do_not_cause_row_explosion(spark):
    duplicates_df = spark.range(300_000).withColumns(
        {"dataset_id": lit(1), "country": lit("a")}
    )
    economies = duplicates_df.withColumn(
        "gdp_usd_billion", duplicates_df.id.cast("double")
    )
    leaders = reports.region_leaders(
        economies, duplicates_df.withColumn("region_name", lit("R"))
    )
    assert_rows_equal(leaders, [(1, "R", rank, "a", 299_999.0) for rank in range(1, 6)])


def test_member_lists_keep_duplicate_matches_in_order(spark):
    values = [("b", -1.9), ("a", 2.9), ("a", 1e19)]
    members = [("a", None), ("a", None), ("a", 2), ("a", 2), ("b", -1)]
    assert_rows_equal(
        reports.build_member_lists(*tables(spark, values, "abaz")),
        [(1, "R", 5, members)],
    )


def test_staged_rows_are_cleaned_or_tagged_with_first_reject_reason(spark):
    rows = zip(
        ["A [1] ", None, "B", "", "C", None],
        [" 125[n 2]", None, None, "1.5", " — ", "5"],
    )
    files = [
        make_file_record(1, 1, "staged_json", make_staged_extract(*rows), status=None)
    ]
    cleaned = extracts.clean_extracts(
        make_input_table(spark, "gdp_source_files", files)
    )
    assert_rows_equal(
        cleaned.select("row_idx", "country", "gdp_usd_billion", "reject_reason"),
        [
            (1, "A  ", 0.12, None),
            (2, None, None, "no_country"),
            (3, "B", None, "no_value"),
            (4, "", None, "bad_number"),
            (5, "C", None, None),
            (6, None, None, "no_country"),
        ],
    )


def test_parse_nested_rows_skips_invalid_row_indexes(spark):
    body = """{"('Country', '')": {"7": "A", "07": "B", "-1": "C", "1000000000": "D", "x": "E"}}"""
    files = make_input_table(
        spark, "gdp_source_files", [make_file_record(1, 1, "staged_json", body)]
    )
    rows = extracts.parse_nested_rows(files).select("row_idx", "country", "UN")
    assert_rows_equal(rows, [(7, "A", (None, None))])


def test_api_reports_drop_unlabelled_codes_and_have_no_fallback(spark):
    labels = {"A": " Ä", "B": "B", "NULL": None}
    series = {
        "A": {"2025": 100, "25": 1},
        "B": None,
        "NULL": {"2025": 1},
        "WORLD": {"2025": 1},
    }
    rows = [
        *make_api_responses(1, labels, series),
        *make_api_responses(2, labels, series),
    ]
    rows.append(make_file_record(999, 2, "api_values", '{"values": {"NGDPD": {', day=2))
    files = make_input_table(spark, "gdp_source_files", rows)
    assert_rows_equal(api.parse_yearly_values(files), [(1, "A", 2025, " Ä", 100.0)])
    expected = [(1, "A", " Ä", 100.0, True), (1, "B", "B", -1.0, False)]
    assert_rows_equal(api.build_year_report(files, 2025), expected)
