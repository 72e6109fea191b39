"""End-to-end query tests against sample and empty tables."""

import re
import zlib
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tallymill.llm import duckdb_sql, queries
from tallymill.llm.__main__ import main
from tallymill.sources.tables import create_local_table, get_table_path
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    read_table_records,
)

NATIVE_QUERIES = [queries.exact_copies, queries.source_mixture, queries.personal_data]
NATIVE_QUERIES += [queries.benchmark_leaks]
PYTHON_UDF_QUERIES = [queries.near_copies, queries.repeat_removal]
PYTHON_UDF_QUERIES += [queries.toxicity_report, queries.quality_report]


@pytest.fixture(scope="module")
def sample_dir(small_data_dir):
    """Return the dataset directory with extra nulls and duplicates, falling back to sf0.01."""
    dirty_data_dir = Path(small_data_dir).with_name("odd")
    return str(
        dirty_data_dir
        if dirty_data_dir.is_dir()
        else dirty_data_dir.with_name("sf0.01")
    )


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {
        row["doc_id"]: row["text"]
        for row in read_table_records(sample_dir, "documents")
    }


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for table_name, schema in queries.CORPUS_SCHEMAS.items():
        create_local_table(spark, [], schema).write.parquet(
            get_table_path(data_dir, table_name)
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.exact_copies, duckdb_sql.EXACT_DEDUP_SQL),
        (queries.near_copies, duckdb_sql.NEAR_DEDUP_SQL),
    ],
    ids=["exact", "near"],
)
def test_dedup_queries_match_reference_sql(spark, sample_dir, query, sql):
    assert_matches_sql(query(spark, sample_dir), sql, sample_dir)


def test_pii_query_matches_reference_regexes(spark, sample_dir, texts):
    expected = []
    for doc_id, text in texts.items():
        spans = brute_force.find_base_pii_spans(text)
        counts = (
            sum(s[0] == kind for s in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append((doc_id, *counts, sha256(serialized_spans), serialized_spans))
    assert_rows_equal(queries.personal_data(spark, sample_dir), expected)


def test_repeat_removal_matches_brute_force(spark, sample_dir, texts):
    expected = [
        (doc_id, size, size - len(deduplicated), len(spans), sha256(deduplicated))
        for doc_id, size, spans, deduplicated in brute_force.remove_duplicate_passages(
            texts, 200
        )
    ]
    assert_rows_equal(queries.repeat_removal(spark, sample_dir), expected)


def test_flags_only_documents_containing_benchmark_items(spark, sample_dir, texts):
    def normalize(text: str | None) -> str:
        return " ".join(re.findall(r"\w+", (text or "").lower()))

    items = [
        normalize(item["text"]) for item in read_table_records(sample_dir, "benchmark")
    ]
    contaminated_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(map(normalize(text).__contains__, items))
    }
    report_df = queries.benchmark_leaks(spark, sample_dir).select(
        "doc_id", "contaminated"
    )
    assert contaminated_ids
    assert_rows_equal(
        report_df, [(doc_id, doc_id in contaminated_ids) for doc_id in texts]
    )


@pytest.mark.parametrize(
    "query, label, folds, fold, least_accuracy",
    [
        (queries.toxicity_report, "toxic", 3, 1, 0.97),
        (queries.quality_report, "quality", 5, 0, 0.99),
    ],
    ids=["toxicity", "quality"],
)
def test_held_out_accuracy(
    spark, small_data_dir, query, label, folds, fold, least_accuracy
):
    data_dir = str(Path(small_data_dir).with_name("sf0.1"))
    true_labels = {
        row["doc_id"]: row[label] for row in read_table_records(data_dir, "labels")
    }
    rows = query(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == fold) for row in rows
    )
    is_correct = [
        row.predicted == true_labels[row.doc_id]
        for row in rows
        if row.held_out and row[0] in true_labels
    ]
    assert sum(is_correct) >= least_accuracy * len(is_correct)


@pytest.mark.parametrize("query", [queries.toxicity_report, queries.quality_report])
def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, small_data_dir, tmp_path, query
):
    baseline_rows = query(spark, small_data_dir).collect()
    held_out_flag = (
        col("doc_id")
        .isin([row.doc_id for row in baseline_rows if row.held_out])
        .cast("int")
    )
    column_overrides = {
        "labels": {
            name: col(name).bitwiseXOR(held_out_flag) for name in ("toxic", "quality")
        },
        "documents": {"lang": lit("x"), "source": lit("y")},
    }
    for table_name, columns in column_overrides.items():
        df = queries.read_corpus_table(spark, small_data_dir, table_name)
        df.withColumns(columns).write.parquet(get_table_path(tmp_path, table_name))
    assert_rows_equal(query(spark, str(tmp_path)), baseline_rows)


def test_conversations_round_trip_with_real_vocabulary(spark, sample_dir):
    turns = sorted(
        (
            r["conv_id"],
            r["turn"] is None,
            r["turn"] or 0,
            r["role"] or "",
            r["text"] or "",
        )
        for r in read_table_records(sample_dir, "conversations")
    )
    expected = []
    for conv_id, rows in groupby(turns, lambda row: row[0]):
        conv_turns = [row[3:] for row in rows]
        assistant_text = "".join(
            text for role, text in conv_turns if role == "assistant"
        )
        digest = sha256("".join(f"{role}\n{text}\n" for role, text in conv_turns))
        expected.append(
            (
                conv_id,
                len(conv_turns),
                digest,
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    report_df = queries.chat_report(
        queries.read_corpus_table(spark, sample_dir, "conversations")
    )
    assert_rows_equal(report_df.drop("formatted_chars", "tree_id"), expected)


@pytest.mark.parametrize("query", NATIVE_QUERIES + PYTHON_UDF_QUERIES)
def test_empty_input_returns_no_rows_and_plan_avoids_slow_operators(
    spark, empty_dir, query
):
    result_df = query(spark, empty_dir)
    assert not re.search(
        "Cartesian|NestedLoop|BatchEvalPython", get_physical_plan(result_df)
    )
    assert query in PYTHON_UDF_QUERIES or not re.search(
        "Python|Arrow|Pandas", get_physical_plan(result_df)
    )
    assert result_df.collect() == []


@pytest.mark.parametrize("report", ["chat_report", "secret_report"])
def test_cli_writes_empty_report_for_empty_input(spark, empty_dir, tmp_path, report):
    main([report, empty_dir, str(tmp_path / "report")])
    assert spark.read.parquet(str(tmp_path / "report")).isEmpty()
