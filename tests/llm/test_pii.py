"""Tests for PII detection and redaction. All names, numbers and addresses are synthetic."""

import random

import numpy as np
import pytest

from tallymill.llm.pii import detect_pii_spans
from tallymill.llm.spans import redact
from tallymill.llm.weak_supervision import estimate_reliabilities, train_classifier
from tallymill.sources.tables import create_local_table
from tests.llm import brute_force
from tests.llm.corpora import make_dirty_documents, documents
from tests.support import assert_rows_equal

EXTENDED_PII_CASES = {
    "A letter from Mary Johnson came.": [("name", "Mary Johnson")],
    "Ask Dr. Quillon Varnby today": [("name", "Quillon Varnby")],
    "Dear Orla Pemmick, welcome": [("name", "Orla Pemmick")],
    "call 415-555-0132 now": [("local_phone", "415-555-0132")],
    "SSN: 123-45-6789.": [("national_id", "123-45-6789")],
    "pay GB82 WEST 1234 5698 7654 32 please": [
        ("account", "GB82 WEST 1234 5698 7654 32")
    ],
    "pay GB83 WEST 1234 5698 7654 32 please": [],
    "born on 1980-02-29 in town": [("birth_date", "1980-02-29")],
    "they live at 12 Quince Street now": [("address", "12 Quince Street")],
    "write to jo (at) example (dot) com": [
        ("spelled_email", "jo (at) example (dot) com")
    ],
    "call +1 (415) 555-0132": [],
    "Under the Apache License, Version 2.0 and the General Public License.": [],
    "order 123456789012 left on 2024-01-05 for New Harbour": [],
}


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        *"a0129..@@-+ ()é😀\n",
        "255",
        "256",
        "0001",
        "4111111111111111",
        "x@y.z",
        "1.2.3.4",
    ]
    texts = [
        None,
        "",
        "1.2.3.4.5.6.7.8 999.1.1.1.1",
        "a@b.c_d@e.f@g.h",
        "+1 4111 1111 1111 1111",
    ]
    texts += ["".join(rng.choices(fragments, k=30)) for _ in range(1500)]
    spans_df = detect_pii_spans(
        make_dirty_documents(spark, dict(enumerate(texts)))
    ).filter("is_base")
    expected = [
        (doc_id, *span)
        for doc_id, text in enumerate(texts)
        for span in brute_force.find_base_pii_spans(text)
    ]
    assert {kind for _, kind, _, _ in expected} == {"email", "ip", "card", "phone"}
    assert_rows_equal(spans_df.select("doc_id", "kind", "start", "end"), expected)


def test_classifier_detects_extended_pii_without_false_positives(spark):
    spans_df = detect_pii_spans(documents(spark, enumerate(EXTENDED_PII_CASES))).filter(
        "NOT is_base"
    )
    expected = [
        (doc_id, *span)
        for doc_id, spans in enumerate(EXTENDED_PII_CASES.values())
        for span in spans
    ]
    assert_rows_equal(spans_df.select("doc_id", "kind", "value"), expected)


def test_handles_long_repetitive_texts_and_many_matches(spark):
    long_texts = [
        "a" * 300_000,
        "1 " * 150_000,
        "a@b" + ".c" * 100_000,
        "Aa " * 5000,
        "x@y.z " * 5000,
    ]
    docs = documents(
        spark, [(doc_id, f"{text};e@f.gh") for doc_id, text in enumerate(long_texts)]
    )
    span_stats_df = (
        detect_pii_spans(docs).groupBy("doc_id").agg({"end": "max", "kind": "count"})
    )
    expected = [
        (doc_id, len(text) + 7, count)
        for doc_id, (text, count) in enumerate(zip(long_texts, [1, 1, 2, 1]))
    ]
    expected += [(4, len(long_texts[4]) + 7, 5001)]
    assert_rows_equal(
        span_stats_df.select("doc_id", "max(end)", "count(kind)"), expected
    )


def test_redact_merges_overlapping_spans(spark):
    docs = documents(spark, [(1, "é😀 secret, more"), (2, "clean"), (3, None)])
    span_rows = [(1, 3, 7), (1, 5, 9), (1, 11, 15)]
    spans_df = create_local_table(spark, span_rows, "doc_id bigint, start int, end int")
    assert_rows_equal(
        redact(docs, spans_df, "#"), [(1, "é😀 #, #"), (2, "clean"), (3, "")]
    )


def test_weak_supervision_recovers_reliabilities_and_beats_majority_vote(spark):
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.85, 0.65, 0.6, 0.6])
    true_labels = rng.choice([-1, 1], (8000, 1))
    votes = np.where(rng.random((8000, 5)) < reliabilities, true_labels, -true_labels)
    votes[rng.random(votes.shape) < 0.2] = 0
    features = [
        [f"{labeler}:{vote}" for labeler, vote in enumerate(row)] for row in votes
    ]
    schema = "votes array<int>, features array<string>, truth boolean"
    votes_df = create_local_table(
        spark, zip(votes.tolist(), features, (true_labels[:, 0] > 0).tolist()), schema
    )
    votes_df = votes_df.repartition(2)
    estimated = estimate_reliabilities(votes_df, 5)
    assert estimated == pytest.approx(reliabilities, abs=0.03)
    num_correct = votes_df.filter(
        (train_classifier(votes_df, estimated, 1000) >= 0.5) == votes_df.truth
    ).count()
    assert (
        num_correct > 1.03 * ((votes.sum(axis=1) >= 0) == (true_labels[:, 0] > 0)).sum()
    )
