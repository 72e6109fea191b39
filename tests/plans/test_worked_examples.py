"""Check queries against hand-computed results on small synthetic inputs: nulls, ties and boundaries."""

import math
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.registry import discover_queries
from tallymill.sources.tables import SCHEMAS, get_table_path
from tests.support import assert_rows_equal

JANUARY = datetime(2024, 1, 31, 23, 59, 59)
FEBRUARY = datetime(2024, 2, 1)


@pytest.fixture
def given(spark, tmp_path):
    """Return a function that writes an input table, filling unspecified columns with null."""

    def write_table(table: str, columns: str, rows: list[tuple]) -> None:
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), get_table_path(tmp_path, table)
        )

    return write_table


@pytest.fixture
def result(spark, tmp_path):
    return lambda query_name: discover_queries()[query_name](spark, str(tmp_path))


def test_payment_mix_counts_only_valid_trips_with_known_payment_type(given, result):
    rows = [(JANUARY, 1, 2.0), (JANUARY, 1, 2.0), (JANUARY, 1, 3.0), (JANUARY, 4, 1.0)]
    rows += [
        (JANUARY, 0, 9.0),
        (JANUARY, None, 9.0),
        (JANUARY, 2, 0.0),
        (JANUARY, 2, math.inf),
    ]
    rows += [(FEBRUARY, 2, 5.0), (None, 2, 5.0), (datetime(2025, 1, 1), 2, 5.0)]
    given("taxi_trips", "tpep_pickup_datetime payment_type fare_amount", rows)
    expected = [("2024-01", "card", 3, 7.0, 0.75), ("2024-01", "dispute", 1, 1.0, 0.25)]
    assert_rows_equal(
        result("trip_payment_mix"), [*expected, ("2024-02", "cash", 1, 5.0, 1.0)]
    )


def test_tied_fares_rank_by_pickup_time(given, result):
    rows = [(1, 10.0, FEBRUARY), *[(1, 5.0, FEBRUARY)] * 3, *[(1, 5.0, JANUARY)] * 3]
    rows += [
        (2, 4.0, JANUARY),
        (2, math.nan, JANUARY),
        (2, 9.0, None),
        (None, 99.0, JANUARY),
    ]
    given("taxi_trips", "pulocationid fare_amount tpep_pickup_datetime", rows)
    expected = [
        (1, 1, 10.0, FEBRUARY, 6.0),
        (1, 5, 5.0, FEBRUARY, 6.0),
        (2, 1, 4.0, JANUARY, 4.0),
    ]
    expected += [(1, rank, 5.0, JANUARY, 6.0) for rank in (2, 3, 4)]
    assert_rows_equal(result("trip_zone_top5_fares"), expected)


def test_route_counts_are_directional_and_break_ties_by_zone(given, result):
    rows = [(2, 1), (1, 2), (1, 1), (3, 3), (3, 3), (None, 1), (1, None)]
    given("taxi_trips", "pulocationid dolocationid", rows)
    expected = [(3, 3, 2, 1), (1, 1, 1, 2), (1, 2, 1, 3), (2, 1, 1, 4)]
    assert_rows_equal(result("profile_value_counts"), expected)


def test_customer_search_excludes_nulls_but_keeps_empty_strings(given, result):
    matching_rows = [
        (1, "lark", "", "", "Veldoria"),
        (2, "lark", "a", "lunmere", "Quelmark"),
    ]
    excluded_rows = [
        (3, " Lark", "a", "b", "Veldoria"),
        (4, None, "a", "b", "Veldoria"),
        (5, "Rook", None, "b", "Veldoria"),
        (6, "Rook", "a", None, "Veldoria"),
        (7, "Wren", "a", "Lunmere", "Ostrevia"),
        (8, "Wren", "a", "b", "Ostrevia "),
    ]
    given(
        "trade_customers",
        "customer_id customer_name address city country",
        matching_rows + excluded_rows,
    )
    assert_rows_equal(result("customer_search"), matching_rows)


def test_country_ranking_requires_six_customers_and_sorts_nulls_first_in_ties(
    given, result
):
    countries = ["a"] * 7 + ["Z", "", None, "b"] * 6 + ["A"] * 5
    given("trade_customers", "customer_id country", list(enumerate(countries)))
    expected = [(1, "a", 7), (2, None, 6), (3, "", 6), (4, "Z", 6), (5, "b", 6)]
    assert_rows_equal(result("customers_per_country"), expected)


def test_address_list_sort_falls_back_to_country(given, result):
    rows = [(1, "x", "", "b", "A"), (2, "x", "1", None, "Z"), (3, None, "1", "b", "A")]
    rows += [(4, "x", "1", None, None)]
    given("trade_customers", "customer_id address postal_code city country", rows)
    expected = [
        (4, None, None, 1),
        (2, None, None, 2),
        (1, None, "xbA", 3),
        (3, None, None, 4),
    ]
    assert_rows_equal(result("customer_address_list"), expected)


def test_orders_are_grouped_by_customer_name_including_null(given, result):
    names = [(1, "Ash"), (2, "Ash"), (3, "ash"), (4, None)]
    given("trade_customers", "customer_id customer_name", names)
    customer_ids = [1, 2] * 13 + [3] * 25 + [4, 99, None] * 9
    given("trade_orders", "order_id customer_id", list(enumerate(customer_ids)))
    assert_rows_equal(result("orders_per_customer_name"), [("Ash", 26), (None, 27)])


def test_cheap_product_price_threshold_is_exclusive(given, result):
    given("supplier", "s_suppkey s_name", [(key, "Same") for key in range(1, 7)])
    given(
        "part",
        "p_partkey p_retailprice",
        [(1, 900.04), (2, 900.05), (3, None), (4, math.nan)],
    )
    lines = [(1, 1), (1, 1), (2, 2), (3, 3), (4, 4), (5, None), (None, 1), (6, 1)]
    given("lineitem", "l_suppkey l_partkey", lines)
    assert_rows_equal(
        result("suppliers_with_cheap_products"), [(1, "Same"), (6, "Same")]
    )


def test_missing_quantity_is_labelled_under_30_and_missing_tax_defaults_to_zero(
    given, result
):
    rows = [
        (30.5, 10.0, 0.5),
        (30.0, 10.0, None),
        (None, None, 0.5),
        (math.nan, 8.0, math.inf),
    ]
    given("lineitem", "l_quantity l_extendedprice l_tax", rows)
    expected = [
        ("greater than 30", 15.0),
        ("30", 10.0),
        ("under 30", None),
        ("under 30", 8.0),
    ]
    expected_rows = [
        (None, None, f"The quantity is {label}", price) for label, price in expected
    ]
    assert_rows_equal(result("order_line_labels"), expected_rows)


def test_partners_keep_duplicates_and_places_are_deduplicated(given, result):
    customers = [(1, "Ash", "Lunmere", "Veldoria"), (2, None, None, "Ostrevia")]
    suppliers = [
        *customers,
        (3, "Elm", "Lunmere", None),
        (4, "Elm", "Lunmere", "veldoria"),
    ]
    given("trade_customers", "customer_id customer_name city country", customers)
    given("trade_suppliers", "supplier_id supplier_name city country", suppliers)
    expected = [("customer", *row) for row in customers] + [
        ("supplier", *row) for row in suppliers
    ]
    assert_rows_equal(result("business_partners"), expected)
    assert_rows_equal(
        result("home_market_places"), [("Lunmere", "Veldoria"), (None, "Ostrevia")]
    )


def test_orders_are_grouped_by_month_including_null_dates(given, result):
    rows = [(JANUARY, 1, 7), (JANUARY, 1, None), (FEBRUARY, None, 7), (None, 1, None)]
    given("trade_orders", "order_date shipper_id employee_id", rows)
    expected = [("2024-01", 2024, 1, 1, 2, 1), ("2024-02", 2024, 2, None, 1, 1)]
    assert_rows_equal(
        result("orders_per_month_and_shipper"), [*expected, (None, None, None, 1, 1, 0)]
    )


def test_price_list_sorts_null_brands_first_and_null_prices_last(given, result):
    rows = [(None, 9, 1.0), ("A", 4, 7.0), ("A", 2, 5.0), ("A", 3, 5.0), ("A", 1, None)]
    given("part", "p_brand p_partkey p_retailprice", rows[::-1])
    price_list = result("product_price_list").select("list_no", "p_partkey")
    assert_rows_equal(price_list, enumerate([9, 4, 2, 3, 1], start=1))


def test_distinct_values_are_case_sensitive_and_distinguish_null_from_empty(
    given, result
):
    given(
        "trade_suppliers",
        "supplier_id city",
        list(enumerate(["a", "a", "A", "", None])),
    )
    values = result("profile_distinct_values").where("column_name IN ('city', 'phone')")
    expected = [("city", "a", 2), ("city", "A", 1), ("city", "", 1), ("city", None, 1)]
    assert_rows_equal(values, [*expected, ("phone", None, 5)])


def test_country_names_require_exact_match_within_dataset(given, result):
    given(
        "gdp_current",
        "dataset_id country",
        [(1, "Ash"), (1, "Élm"), (1, "Élm"), (2, "Ash")],
    )
    given(
        "region_members",
        "dataset_id country",
        [(1, "Ash"), (1, "Elm"), (3, "Ash"), (3, "Ash")],
    )
    expected = [(1, "Élm", "region_members", 2), (2, "Ash", "region_members", 1)]
    expected += [(1, "Elm", "gdp_current", 1), (3, "Ash", "gdp_current", 2)]
    assert_rows_equal(result("region_unmatched_names"), expected)


def test_period_key_validation_requires_full_match(given, result):
    rows = [("2020", 1.0), ("2020", None), ("2020", math.nan), ("2023-2", 1.0)]
    malformed = ["2023-3", "2020\n", "2020 ", "202", "２０２０"]
    given(
        "gdp_past",
        "period_key gdp_usd_billion",
        rows + [(key, None) for key in malformed],
    )
    expected = [("2020", True, 2020, None, 3, 1), ("2023-2", True, 2023, 2, 1, 1)]
    expected += [(key, False, None, None, 1, 0) for key in malformed]
    assert_rows_equal(result("gdp_period_catalog").drop("dataset_id"), expected)


def test_emoticons_are_numbered_within_each_row(given, result):
    rows = [
        (1, None, "at 8pm ^^^ XD &lt;3"),
        (2, 4, ":-)"),
        (2, 4, ":-)"),
        (3, 0, None),
    ]
    given("tweets", "tweet_id polarity tweet_text", rows)
    expected = [
        (1, None, 1, "8p"),
        (1, None, 2, "^^^"),
        (2, 4, 1, ":-)"),
        (2, 4, 1, ":-)"),
    ]
    assert_rows_equal(result("tweet_emoticons"), expected)


@pytest.mark.parametrize("even_terms, stands_out", [("abcd", False), ("abcde", True)])
def test_term_contrast_outlier_threshold_is_exclusive(
    given, result, even_terms, stands_out
):
    """A single nonzero difference among n zeros is sqrt(n) standard deviations above the mean."""
    shared_text = " ".join(even_terms)
    rows = [
        (4, f"{shared_text} sun sun Sun sun the"),
        (0, f"{shared_text} sun{' rain' * 4} the"),
        (2, "sun"),
    ]
    given("tweets", "polarity tweet_text", rows)
    given("stop_words", "word list_name", [("the", "en")])
    expected = [(term, 1, 1, 0, 0.0, False, False) for term in even_terms]
    expected += [("sun", 4, 1, 3, 0.75, stands_out, stands_out)]
    assert_rows_equal(result("tweet_term_contrast"), expected)


def test_term_lookup_reports_exclusion_reason(given, result):
    rows = [
        (4, "now u a b c riza riza riza riza the :)"),
        (0, "now u a b c riza" + " liwa" * 4),
    ]
    given("tweets", "polarity tweet_text", rows)
    given("stop_words", "word list_name", [("the", "en")])
    shared_rows = [("now", 1, 0.25, "common"), ("u", 1, 0.25, "too_short")]
    shared_rows += [(term, 0, 0.0, "absent") for term in ("jatri", "loska", "the")]
    positive_rows = [
        ("riza", 4, 1.0, "kept"),
        ("liwa", 0, 0.0, "absent"),
        (":)", 1, 0.25, "kept"),
    ]
    negative_rows = [
        ("riza", 1, 0.25, "kept"),
        ("liwa", 4, 1.0, "kept"),
        (":)", 0, 0.0, "absent"),
    ]
    expected = [("positive", *row) for row in shared_rows + positive_rows]
    expected += [("negative", *row) for row in shared_rows + negative_rows]
    assert_rows_equal(result("tweet_term_lookup"), expected)


def test_order_lines_with_foreign_key_violations_are_retained(given, result):
    given(
        "part", "p_partkey p_name p_retailprice", [(1, "Nut", 2.5), (2, None, math.nan)]
    )
    lines = [(7, 1, 3.0), (7, 1, 3.0), (7, 2, math.inf), (8, 9, 1.0), (7, None, None)]
    given("lineitem", "l_orderkey l_partkey l_quantity", lines)
    given("orders", "o_orderkey", [(7,)])
    loaded_rows = result("trade_product_load_job").collect()
    assert sorted(row.order_line_id for row in loaded_rows) == [1, 2, 3, 4, 5]
    expected = [(7, 1, 3.0, "Nut", 2.5, False, False)] * 2 + [
        (7, 2, None, None, 0.0, False, False)
    ]
    expected += [
        (8, 9, 1.0, None, None, True, True),
        (7, None, None, None, None, False, False),
    ]
    assert_rows_equal([row[1:] for row in loaded_rows], expected)
