import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col, desc, lit, nullif, spark_partition_id, when

from tallymill.operators import ranking
from tallymill.session import session_settings
from tallymill.sources.tables import create_local_table
from tests.support import assert_rows_equal, get_physical_plan

SCHEMA = "g string, v int, id bigint"

_rng = random.Random(4)
# Skewed data: one group holds half of the rows, and null is also a group key.
ROWS = [
    (
        _rng.choice(["hot"] * 4 + [None, "a", "b", str(id_ % 97)]),
        _rng.randrange(50),
        id_,
    )
    for id_ in _rng.sample(range(-3000, 9000), 3000)
]


@pytest.fixture
def df(spark):
    """Yield ROWS as a DataFrame, with AQE coalescing off so small shuffles keep multiple partitions."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield create_local_table(spark, ROWS, SCHEMA)


def groups(sort_key):
    rows = sorted(ROWS, key=lambda row: (str(row[0]), sort_key(row)))
    return [list(group) for _, group in groupby(rows, key=lambda row: row[0])]


def by_value(row):
    return -row[1], row[2]


@pytest.mark.parametrize("n, salted", [(3, False), (3, True), (1200, False)])
def test_top_n_per_group(df, n, salted):
    top_df = ranking.top_n_per_group(df, ["g"], [desc("v"), "id"], n, salted)
    expected = [
        (*row, rank)
        for rows in groups(by_value)
        for rank, row in enumerate(rows[:n], 1)
    ]
    assert_rows_equal(top_df, expected)


def test_top_n_applies_group_limit_before_shuffle(df):
    assert "row_number(), 3, Partial" in get_physical_plan(
        ranking.top_n_per_group(df, ["g"], ["v"], 3)
    )


def test_with_row_number_has_no_gaps_across_partitions(df):
    numbered_df = ranking.with_row_number(df, [desc("v"), "id"], "no")
    assert_rows_equal(
        numbered_df, [(*row, n) for n, row in enumerate(sorted(ROWS, key=by_value), 1)]
    )
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1


def test_with_row_number_handles_no_ordering_and_empty_input(df):
    assert_rows_equal(
        ranking.with_row_number(df, [], "no").select("no"), zip(range(1, len(ROWS) + 1))
    )
    assert ranking.with_row_number(df.filter("v < 0"), ["v"], "no").collect() == []


@pytest.mark.parametrize("max_group_rows", [10, 10_000])
def test_group_splitting_preserves_row_numbers_and_running_totals(df, max_group_rows):
    order_by = [desc("v"), "id"]
    ranked_df = ranking.with_group_row_number(df, ["g"], order_by, max_group_rows)
    assert_rows_equal(
        ranked_df,
        [(*row, n) for rows in groups(by_value) for n, row in enumerate(rows, 1)],
    )
    totals_df = ranking.with_running_total(
        df, ["g"], order_by, col("v"), "total", max_group_rows
    )
    expected = [
        (*row, total)
        for rows in groups(by_value)
        for row, total in zip(rows, accumulate(v for _, v, _ in rows))
    ]
    assert_rows_equal(totals_df, expected)


def test_large_group_is_ranked_across_multiple_partitions(df):
    ranked_df = ranking.with_group_row_number(df, ["g"], ["id"], max_group_rows=10)
    group_partitions = ranked_df.select("g", spark_partition_id()).distinct().collect()
    assert sum(group == "hot" for group, _ in group_partitions) > 1


def test_skewed_group_is_split_even_below_row_limit(spark):
    group_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("g")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = ranking.with_group_row_number(
            spark.range(90_000).select("id", group_key), ["g"], ["id"]
        )
        skewed_rows = (
            ranked_df.withColumn("task", spark_partition_id()).filter("g = 0").collect()
        )
    assert all(row.rank_no == row.id // 3 + 1 for row in skewed_rows)
    assert len({row.task for row in skewed_rows}) > 1


@pytest.mark.parametrize("span", [1, 7, 500, 10**6])
def test_with_lead_finds_next_value_across_buckets(df, span):
    value = nullif("v", lit(0))
    expected = [
        (*row, next_row and (next_row[1] or None))
        for rows in groups(lambda row: row[2])
        for row, next_row in zip(rows, [*rows[1:], None])
    ]
    assert_rows_equal(ranking.with_lead(df, ["g"], "id", value, "next", span), expected)


def test_with_lead_handles_full_bigint_range(spark):
    rng = random.Random(13)
    random_ids = (
        rng.choice([-1, 1]) * rng.getrandbits(rng.randint(1, 63)) for _ in range(2000)
    )
    ids = sorted({-(2**63), 2**63 - 2, 2**63 - 1, *random_ids})
    df = create_local_table(spark, (("hot", id_) for id_ in ids), "g string, id bigint")
    lead_df = ranking.with_lead(df, ["g"], "id", col("id"), "next")
    assert_rows_equal(lead_df.drop("g"), zip(ids, [*ids[1:], None]))


def test_get_latest_per_key(df):
    expected = [rows[-1] for rows in groups(lambda row: row[1:])]
    assert_rows_equal(ranking.get_latest_per_key(df, ["g"], ["v", "id"]), expected)


def test_head_and_tail_overlap_in_short_table(spark):
    result_df = ranking.head_and_tail(spark.range(3), "id", n=2)
    assert_rows_equal(
        result_df, [("head", 1, 0), ("head", 2, 1), ("tail", 1, 1), ("tail", 2, 2)]
    )
