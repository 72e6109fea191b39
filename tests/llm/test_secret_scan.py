"""Tests for secret scanning. All keys and passwords are synthetic random strings."""

import random
import string

import pytest
from pyspark.sql.functions import col, lit

from tallymill.llm import secret_scan
from tallymill.llm.forest import train_random_forest
from tallymill.sources.tables import create_local_table
from tests.llm.corpora import make_dirty_documents, documents, generate_text
from tests.support import assert_rows_equal

FINDINGS_SCHEMA = (
    "before string, value string, after string, path string, is_secret boolean"
)


def findings(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)

    def make_finding() -> tuple:
        hex_value = "".join(rng.choices("0123456789abcdef", k=rng.choice([32, 40, 64])))
        alnum_value = "".join(rng.choices(string.ascii_letters + string.digits, k=24))
        dictionary_phrase = "_".join(rng.sample(secret_scan.DICTIONARY, 4))
        prefix, value, path, is_secret = rng.choice(
            [
                ("token = ", hex_value, "app.py", True),
                ("password: ", alnum_value, None, True),
                ("", f"ghp_{alnum_value}", "app.py", True),
                ("commit ", hex_value, "app.py", False),
                ("token = ", dictionary_phrase, "app.py", False),
                ("token = ", hex_value, "tests/keys.py", False),
            ]
        )
        return (
            f"{generate_text(rng.random(), 5)} {prefix}",
            value,
            " é",
            path,
            is_secret,
        )

    return [make_finding() for _ in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *findings(1, 600),
        (None, None, None, None, False),
        ("a", "b", "c", "d", None),
    ]
    return secret_scan.train(
        create_local_table(spark, rows, FINDINGS_SCHEMA), trees=12, depth=6
    )


def test_locates_and_classifies_held_out_findings(spark, model):
    held_out = findings(2, 300)
    rows = [(doc_id, "".join(row[:3]), row[3]) for doc_id, row in enumerate(held_out)]
    docs = create_local_table(spark, rows, "doc_id bigint, text string, file string")
    detections = sorted(secret_scan.scan_secrets(docs, model, col("file")).collect())
    expected_spans = [
        (len(before), len(before + value), value) for before, value, *_ in held_out
    ]
    assert [(row.start, row.end, row.value) for row in detections] == expected_spans
    assert (
        sum(row.is_secret == finding[-1] for row, finding in zip(detections, held_out))
        >= 294
    )


def test_handles_dirty_rows_and_long_texts(spark, model):
    key = "9c8b45435718dcc700c184a7e303cdc64c6a8f7f"
    long_text = "word " * 200_000
    texts = {
        1: None,
        2: "",
        3: "x" * 200_000,
        4: f"{long_text}token = {key}",
        5: f"😀 commit {key}",
    }
    detections_df = secret_scan.scan_secrets(
        make_dirty_documents(spark, texts), model, lit(None)
    )
    expected = [(3, 0), (4, len(long_text) + 8), (5, 9)]
    assert_rows_equal(detections_df.select("doc_id", "start"), expected)
    assert_rows_equal(
        detections_df.filter("doc_id > 3").select("doc_id", "is_secret"),
        [(4, True), (5, False)],
    )


def test_flags_all_candidates_without_training_data(spark):
    untrained_model = secret_scan.train(
        create_local_table(spark, [], FINDINGS_SCHEMA), trees=2, depth=1
    )
    docs = documents(spark, [(1, "see db://app:hunter22@host")])
    detections_df = secret_scan.scan_secrets(docs, untrained_model, lit("")).select(
        "value", "score", "is_secret"
    )
    assert_rows_equal(detections_df, [("hunter22", 0.5, True)])


def test_random_forest_learns_nonlinear_decision_boundary(spark):
    rng = random.Random(3)
    feature_vectors = [[rng.randrange(10) for _ in range(4)] for _ in range(1500)]
    rows = [
        (key, x, int((2 < x[0] < 7) != (x[1] > 6)))
        for key, x in enumerate(feature_vectors)
    ]
    df = create_local_table(
        spark, rows, "key bigint, values array<int>, label int"
    ).repartition(2)
    forest = train_random_forest(df.filter("key < 1200"), trees=16, depth=8, seed=0)
    predicted = (forest.probability(col("values")) >= 0.5).cast("int")
    assert df.filter("key >= 1200").filter(predicted == col("label")).count() >= 285
