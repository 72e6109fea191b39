"""Invariants that must hold for every registered query."""

import re

import pyarrow.parquet as pq
import pytest

from tallymill.registry import discover_queries
from tallymill.sources.tables import SCHEMAS, get_table_path
from tests.support import get_physical_plan

QUERIES = discover_queries()

PYTHON_UDF_QUERIES = {
    "custom_map_reduce",
    "custom_text_function",
    "gdp_page_rows",
    "region_page_members",
    "tweet_mentions",
}

EMPTY_INPUT_ROW_COUNTS = {
    "constraint_report": 9,
    "customer_maintenance_job": 1,
    "product_price_summary": 1,
    "profile_columns": 6,
    "profile_correlations": 121,
    "profile_describe": 11,
    "profile_distinct_counts": 6,
    "trade_load_job": 20,
    "trip_fare_model": 1,
    "trip_totals": 1,
    "tweet_gap_statistics": 2,
    "tweet_term_lookup": 16,
}


@pytest.fixture(scope="module")
def empty_data_dir(small_data_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("empty"))
    for name in SCHEMAS:
        schema = pq.read_schema(get_table_path(small_data_dir, name))
        pq.write_table(schema.empty_table(), get_table_path(output_dir, name))
    return output_dir


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables_and_has_scalable_plan(spark, empty_data_dir, name):
    result_df = QUERIES[name](spark, empty_data_dir)
    plan = get_physical_plan(result_df)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)
    assert ("ArrowEvalPython" in plan or "MapInArrow" in plan) == (
        name in PYTHON_UDF_QUERIES
    )
    assert len(result_df.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_trip_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_data_dir, capsys
):
    QUERIES["trip_totals"](spark, small_data_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThan(fare_amount,0.0)" in plan
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2024-01-01T00:00)" in plan
    columns = (
        "tpep_pickup_datetime:timestamp_ntz,trip_distance:double,fare_amount:double"
    )
    assert f"ReadSchema: struct<{columns}>" in plan
