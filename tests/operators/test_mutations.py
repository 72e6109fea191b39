import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tallymill.operators import mutations
from tallymill.operators.mutations import Delete, Insert, Update
from tallymill.sources.tables import create_local_table
from tests.support import assert_rows_equal

SCHEMA = "k string, v int"

keyed_values = st.dictionaries(st.sampled_from("abcd"), st.none() | st.integers(0, 3))


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(keyed_values, keyed_values)
def test_upsert_matches_dict_update_and_is_idempotent(spark, old, new):
    source_df = create_local_table(spark, new.items(), SCHEMA)
    merged_df = mutations.upsert(
        create_local_table(spark, old.items(), SCHEMA), source_df, ["k"]
    )
    outcomes = {k: "updated" if k in old else "inserted" for k in new}
    assert_rows_equal(
        merged_df, [(k, v, outcomes.get(k, "kept")) for k, v in (old | new).items()]
    )
    rerun_df = mutations.upsert(merged_df.drop("outcome"), source_df, ["k"])
    assert_rows_equal(rerun_df.drop("outcome"), (old | new).items())


def test_update_from_nulls_unmatched_rows_and_ignores_new_keys(spark):
    target_df = create_local_table(spark, [("a", 1), ("b", 2)], SCHEMA)
    source_df = create_local_table(spark, [("b", 5), ("c", 3)], SCHEMA)
    assert_rows_equal(
        mutations.update_from(target_df, source_df, ["k"]), [("a", None), ("b", 5)]
    )


def test_update_uses_original_values_and_skips_null_conditions(spark):
    df = create_local_table(spark, [("a", 1), ("b", 2), (None, 3)], SCHEMA)
    updated_df = mutations.update_where(df, df.k == "a", {"k": "z", "v": col("v") + 10})
    assert_rows_equal(updated_df, [("z", 11), ("b", 2), (None, 3)])


def test_delete_keeps_rows_whose_condition_is_null(spark):
    df = create_local_table(spark, [("a", 1), ("b", 2), (None, 3)], SCHEMA)
    assert_rows_equal(mutations.delete_where(df, df.k == "a"), [("b", 2), (None, 3)])


def test_rejects_unknown_columns(spark):
    df = create_local_table(spark, [], SCHEMA)
    with pytest.raises(ValueError, match="typo"):
        mutations.update_where(df, lit(True), {"typo": 1})
    with pytest.raises(ValueError, match="typo"):
        mutations.insert_rows(df, df.toDF("k", "typo"))


def test_mutations_apply_in_order_without_reusing_keys(spark):
    df = create_local_table(spark, [(5, "old", 1)], "id bigint, k string, v int")
    changes = [
        Insert(create_local_table(spark, [("new",)], "k string")),
        Update(col("k") == "new", {"v": 2}),
        Delete(col("v") == 2),
        Insert(
            create_local_table(
                spark, [(9, "late"), (3, "early")], "place int, k string"
            ),
            ["place"],
        ),
    ]
    result_df, last_key = mutations.apply_mutations(df, changes, "id", last_key=5)
    assert_rows_equal(result_df, [(5, "old", 1), (7, "early", None), (8, "late", None)])
    assert last_key == 8
