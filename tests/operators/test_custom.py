from collections import Counter

import pytest
from pyspark.errors import PythonException

from tallymill.operators import custom
from tests.support import assert_rows_equal, evaluate_column_function

TEXTS = ["ab", None, "", "é😀"] * 20
REVERSED_TEXTS = ["ba", None, "", "😀é"] * 20


def test_map_values_skips_nulls(spark):
    results = evaluate_column_function(
        spark, lambda text: custom.map_values(text, lambda s: s[::-1]), TEXTS
    )
    assert results == REVERSED_TEXTS


@pytest.mark.parametrize("size", [1, 3, 1000])
def test_map_chunks_result_is_independent_of_chunk_size(spark, size):
    def reverse_texts(chunk):
        return [
            text[::-1] if len(chunk) <= size else "chunk too large" for text in chunk
        ]

    results = evaluate_column_function(
        spark, lambda text: custom.map_chunks(text, reverse_texts, size), TEXTS
    )
    assert results == REVERSED_TEXTS


def test_map_chunks_requires_one_result_per_input(spark):
    with pytest.raises(PythonException, match="shorter"):
        evaluate_column_function(
            spark, lambda text: custom.map_chunks(text, lambda chunk: []), ["a"]
        )


def test_flat_map_emits_zero_or_more_rows_per_input(spark):
    def repeat_row(row):
        return [(row["id"], None)] * row["id"]

    result_df = custom.flat_map(spark.range(3), repeat_row, "n int, s string")
    assert_rows_equal(result_df, [(1, None), (2, None), (2, None)])


@pytest.mark.parametrize("max_open_keys", [1, 100_000])
def test_map_reduce_aggregates_across_tasks_and_batches(spark, max_open_keys):
    def mapper(row):
        for key in ("hot", None, str(row["id"] % 1000))[: row["id"] % 4]:
            yield key, (row["id"],)

    expected = Counter()
    for row_id in range(30_000):
        for key, (value,) in mapper({"id": row_id}):
            expected[key] += value
    df = spark.range(30_000)
    schema = "k string, n bigint"
    reduced_df = custom.map_reduce(
        df, mapper, lambda a, b: (a[0] + b[0],), schema, max_open_keys
    )
    assert_rows_equal(reduced_df, expected.items())
