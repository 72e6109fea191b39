from collections import Counter

from tallymill.plans.words import counting, queries
from tallymill.session import session_settings
from tests.support import assert_rows_equal, read_table_records


def test_counts_are_written_in_code_point_order_and_overwrite_previous_output(
    spark, tmp_path
):
    input_dir = tmp_path / "texts"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    (input_dir / "a.txt").write_text("earlier")
    counting.count_words_in_folder(spark, str(input_dir), str(output_dir))

    (input_dir / "a.txt").write_text(
        'Go go\r\n\n go,\N{NO-BREAK SPACE}"é"', encoding="utf-8"
    )
    (input_dir / "b.txt").write_text("go\t😀 ｚ", encoding="utf-8")
    expected = [('"é"', 1), ("Go", 1), ("go", 2), ("go,", 1), ("ｚ", 1), ("😀", 1)]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_rows_equal(
            counting.count_words_in_folder(spark, str(input_dir), str(output_dir)),
            expected,
        )
    part_files = sorted((output_dir / "counts").glob("part-*"))
    assert len(part_files) > 1
    output_text = "".join(path.read_text(encoding="utf-8") for path in part_files)
    assert output_text == "".join(f"{word}\t{n}\n" for word, n in expected)


def test_partial_counts_are_summed_across_files(spark, tmp_path):
    # The malformed counts are synthetic test data.
    (tmp_path / "a").write_text("go\t2\ngo\tx\nlost\t1x\n")
    (tmp_path / "b").write_text("go\t3\nGo\t1\nGo\t1\n")
    assert_rows_equal(
        counting.merge_partial_counts(spark, str(tmp_path)), [("go", 5), ("Go", 2)]
    )


def test_approx_frequent_words_are_within_error_bounds(spark, data_dir):
    texts = (row["text"] or "" for row in read_table_records(data_dir, "documents"))
    exact_counts = Counter(word for text in texts for word in text.split())
    total = exact_counts.total()
    rows = queries.approx_frequent_words(spark, data_dir).collect()
    assert {word for word, n in exact_counts.items() if n >= 0.002 * total} <= {
        row.word for row in rows
    }
    for word, estimate, total_words in rows:
        assert total_words == total
        assert exact_counts[word] >= 0.001 * total >= abs(estimate - exact_counts[word])
