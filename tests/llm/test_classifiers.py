"""Classifier tests on synthetic data; "blarg" is a placeholder insult and "zorbs" a target group."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm import quality, toxicity
from tallymill.llm.classifiers import TrainingExamples, fit_on_sample
from tallymill.sources.tables import create_local_table
from tests.llm.corpora import documents, generate_text, with_conflicting_columns, words

LABELS_SCHEMA = "doc_id bigint, label int"
CLASSIFIERS = [(toxicity, toxicity.toxicity_scores), (quality, quality.quality_scores)]


def make_examples(labeled_texts: list[tuple[str, int]]) -> TrainingExamples:
    texts, labels = zip(*labeled_texts)
    return TrainingExamples(pa.array(texts), np.array(labels, np.int64))


def test_factorization_machine_learns_interactions_that_linear_weights_cannot():
    """Each of the four words is equally common in both classes, so only word pairs are predictive."""

    def make_labeled_text(seed: int) -> tuple[str, int]:
        rng = random.Random(seed)
        insult, group = rng.randrange(2), rng.randrange(2)
        tokens = [
            *words(seed + 10**6, 8, 60),
            ("blarg", "snorf")[insult],
            ("zorbs", "quins")[group],
        ]
        return " ".join(rng.sample(tokens, len(tokens))), int(insult == group)

    model = toxicity.fit(
        make_examples([make_labeled_text(seed) for seed in range(2000)]),
        toxicity.Settings(),
    )
    held_out = make_examples([make_labeled_text(seed) for seed in range(2000, 2400)])
    assert ((model.predict(held_out.texts) >= 0.7) == held_out.labels).mean() >= 0.97
    model.factors[:] = 0
    assert ((model.predict(held_out.texts) >= 0.5) == held_out.labels).mean() <= 0.8


def test_detects_insults_at_end_of_long_text_case_insensitively():
    labeled_texts = [
        (generate_text(n, 80) + " blarg zorbs" * (n % 10 == 0), n % 10 == 0)
        for n in range(600)
    ]
    model = toxicity.fit(make_examples(labeled_texts), toxicity.Settings())
    long_text = generate_text(-1, 50_000)
    clean_score, toxic_score = model.predict(
        pa.array([long_text, f"{long_text} “BLARG” Zorbs!"])
    )
    assert clean_score < 0.3 and toxic_score >= 0.7


def test_subword_and_repetition_features_filter_unseen_low_quality_text(
    spark, monkeypatch
):
    def make_labeled_text(seed: int) -> tuple[str, int]:
        tokens = words(seed, 60, 10**6)
        low_quality_variants = ([f"{word}$$" for word in tokens], tokens[:3] * 20)
        return (
            (" ".join(tokens), 1)
            if seed % 4 > 1
            else (" ".join(low_quality_variants[seed % 2]), 0)
        )

    model = quality.fit(
        make_examples([make_labeled_text(seed) for seed in range(400)]),
        quality.Settings(),
    )
    held_out = make_examples([make_labeled_text(seed) for seed in range(400, 600)])
    filtered_df = quality.filter_by_quality(
        documents(spark, enumerate(held_out.texts.to_pylist())), model, 0.3
    )
    assert [row.doc_id for row in filtered_df.collect()] == np.flatnonzero(
        held_out.labels
    ).tolist()
    scores = model.predict(held_out.texts)
    monkeypatch.setattr(quality, "_SECTION_CHARS", 333)
    assert model.predict(held_out.texts) == pytest.approx(scores, abs=1e-4)


@pytest.mark.parametrize("module, scores", CLASSIFIERS)
def test_row_score_depends_only_on_its_text(spark, module, scores):
    rows = [
        (doc_id, generate_text(doc_id, 30) + " blarg" * (doc_id % 2))
        for doc_id in range(60)
    ]
    rows += [
        (60, None),
        (61, ""),
        (62, "😀"),
        (63, "x" * 10**6),
        (None, rows[1][1]),
        rows[1],
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    labels = [(n, n % 2) for n in range(64)] + [(1, 1), (2, None), (None, 1), (99, 0)]
    model = module.train(
        docs,
        create_local_table(spark, labels, LABELS_SCHEMA),
        module.Settings(steps=300),
    )
    expected_scores = [model.predict(pa.array([text or ""]))[0] for _, text in rows]
    scored_rows = scores(docs, model).collect()
    assert [row.doc_id for row in scored_rows] == [doc_id for doc_id, _ in rows]
    assert [row.score for row in scored_rows] == pytest.approx(
        expected_scores, abs=1e-5
    )
    assert (
        all(0 <= score <= 1 for score in expected_scores)
        and expected_scores[1] > expected_scores[0]
    )


@pytest.mark.parametrize("module, scores", CLASSIFIERS)
def test_scores_default_to_one_half_without_labels(spark, module, scores):
    docs = documents(spark, [(1, "some text"), (2, None)])
    model = module.train(docs, create_local_table(spark, [], LABELS_SCHEMA))
    assert [row.score for row in scores(docs, model).collect()] == [0.5, 0.5]


def test_sample_is_capped_per_label_without_truncating_texts(spark):
    texts = [f"{doc_id:010d}" for doc_id in range(200)] + ["x" * 1000]
    docs = documents(spark, enumerate(texts))
    labels_df = create_local_table(
        spark, [(doc_id, int(doc_id > 196)) for doc_id in range(201)], LABELS_SCHEMA
    )

    def collect_sample(df, max_rows: int, max_bytes: int) -> TrainingExamples:
        return TrainingExamples(
            *fit_on_sample(df, labels_df, lambda x: x, max_rows, max_bytes, 0)
        )

    row_capped = collect_sample(docs, 40, 10**6)
    byte_capped = collect_sample(docs, 400, 200)
    assert np.bincount(row_capped.labels).tolist() == [20, 4]
    assert np.bincount(byte_capped.labels).tolist() == [10, 3]
    assert set(byte_capped.texts.to_pylist()) <= set(texts)
    assert collect_sample(docs.repartition(3), 40, 10**6).texts == row_capped.texts
