import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, when

from tallymill.operators import joins
from tallymill.session import session_settings
from tallymill.sources.tables import create_local_table
from tests.support import assert_rows_equal, get_physical_plan

# Thresholds under which a small test table behaves like one too large to broadcast.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "50",
}


@pytest.mark.parametrize(
    "max_bytes, join", [(100_000, "BroadcastHashJoin"), (5000, "SortMerge")]
)
def test_broadcast_depends_on_measured_size(spark, max_bytes, join):
    right_df = spark.range(10).withColumn("text", lit("x" * 1000))
    joined_df = spark.range(100).join(
        joins.broadcast_if_small(right_df, max_bytes), "id"
    )
    assert len(joined_df.collect()) == 10
    assert join in get_physical_plan(joined_df)


def test_with_group_stats_adds_aggregates_to_every_row(spark):
    df = create_local_table(spark, [("a", 1), ("a", 2), (None, 4)], "g string, v int")
    group_stats_df = joins.with_group_stats(df, ["g"], total=F.sum("v"))
    assert_rows_equal(group_stats_df, [("a", 1, 3), ("a", 2, 3), (None, 4, 4)])
    global_stats_df = joins.with_group_stats(df, [], total=F.sum("v"), top=F.max("v"))
    assert_rows_equal(
        global_stats_df, [("a", 1, 7, 4), ("a", 2, 7, 4), (None, 4, 7, 4)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_join_one_to_many_matches_builtin_join(spark, how):
    parent_df = create_local_table(
        spark, [(1, "one"), (2, None), (3, "three")], "k int, name string"
    )
    child_df = create_local_table(
        spark, [(1, 10), (1, 10), (2, 20), (9, 90), (None, 0)], "k int, v int"
    )
    joined_df = joins.join_one_to_many(parent_df, child_df, "k", how)
    assert_rows_equal(
        joined_df.select("k", "name", "v"), parent_df.join(child_df, "k", how).collect()
    )
    for row in joined_df.collect():
        assert (row.has_parent, row.has_child) == (
            row.k in (1, 2, 3),
            row.v is not None,
        )


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with a third of its rows on one key, in a session that treats it as large."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000).alias("k")
    with session_settings(spark, LARGE_TABLE_CONF):
        yield spark.range(90_000, numPartitions=8).select("id", key)


def test_full_join_splits_skewed_key(spark, skewed):
    joined_df = joins.join_one_to_many(spark.range(6000).toDF("k"), skewed, "k", "full")
    assert len(joined_df.collect()) == 91_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_lookup_join_to_aggregate_splits_skewed_key(skewed):
    joined_df = joins.lookup_join(skewed, skewed.groupBy("k").count(), ["k"])
    partition_sizes = Counter(
        row[-1] for row in joined_df.select("*", spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 90_000
    assert max(partition_sizes.values()) < 9000


def test_lookup_join_splits_non_nullable_skewed_key(skewed):
    non_nullable_df = skewed.withColumn("k", coalesce("k", lit(0)))
    joined_df = joins.lookup_join(
        non_nullable_df, non_nullable_df.groupBy("k").count(), ["k"]
    )
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_lookup_join_does_not_shuffle_duplicate_key_column(skewed, capsys):
    joins.lookup_join(skewed, skewed.groupBy("k").count(), ["k"]).explain("formatted")
    assert set(
        re.findall(r"\) Exchange\nInput \[(\d+)\]", capsys.readouterr().out)
    ) == {"2"}


@pytest.mark.parametrize("strategy", ["broadcast", "shuffle_merge"])
def test_lookup_join_distinguishes_null_from_zero_and_empty_string(spark, strategy):
    lookup_rows = [(None, None, 1), (0.0, None, 2), (None, "", 3), (math.nan, "a", 4)]
    lookup_df = create_local_table(
        spark, lookup_rows, "x double, s string, found int"
    ).hint(strategy)
    matched = [*lookup_rows, *lookup_rows, (-0.0, None, 2)]
    unmatched = [(0.0, "", None)]
    df = create_local_table(
        spark, matched + unmatched, "x double, s string, wanted int"
    )
    expected = {
        "inner": [(*row, row[2]) for row in matched],
        "left": [(*row, row[2]) for row in matched + unmatched],
        "left_semi": matched,
        "left_anti": unmatched,
    }
    for how, rows in expected.items():
        assert_rows_equal(joins.lookup_join(df, lookup_df, ["x", "s"], how), rows)


@pytest.mark.parametrize("is_unique", [False, True])
def test_semi_and_anti_joins_never_match_null_keys(spark, is_unique):
    left_df = create_local_table(spark, [(1,), (2,), (None,)], "k int")
    right_df = create_local_table(spark, [(1,), (1,), (None,)], "k bigint")
    assert_rows_equal(joins.semi_join(left_df, right_df, ["k"], is_unique), [(1,)])
    assert_rows_equal(
        joins.anti_join(left_df, right_df, ["k"], is_unique), [(2,), (None,)]
    )


@pytest.mark.parametrize(
    "values, any_of, all_of",
    [([], [], [1, 2]), ([1, 1], [1], [1]), ([1, 2], [1, 2], []), ([1, None], [1], [1])],
)
def test_with_any_all_flags(spark, values, any_of, all_of):
    keys_df = create_local_table(spark, [(1,), (2,)], "k int")
    flagged_df = joins.with_any_all_flags(
        keys_df, "k", create_local_table(spark, zip(values), "v int")
    )
    assert_rows_equal(flagged_df, [(k, k in any_of, k in all_of) for k in (1, 2)])
