from collections import Counter

from tallymill.operators import naive_bayes
from tallymill.sources.tables import create_local_table
from tests.support import assert_rows_equal

SCHEMA = "text string, liked boolean"


def score_texts(spark, examples, texts, model_path):
    training_df = create_local_table(spark, examples, SCHEMA)
    naive_bayes.train(training_df, "text", training_df.liked, model_path)
    return naive_bayes.score(
        create_local_table(spark, zip(texts), "text string"), "text", model_path
    )


def test_scores_match_reference_formula(spark, tmp_path):
    examples = [
        ("Good good day", True),
        ("fine", True),
        (None, True),
        ("bad DAY", False),
    ]
    positive = Counter(good=2, day=1, fine=1)
    negative = Counter(bad=1, day=1)

    def compute_expected_probability(text):
        odds = (3 + 1) / (1 + 1)
        for word in (text or "").lower().split():
            if word in positive + negative:
                odds *= ((positive[word] + 1) / (4 + 4)) / (
                    (negative[word] + 1) / (2 + 4)
                )
        return odds / (1 + odds)

    texts = ["GOOD", "bad bad day", "bad bad day", "unseen", "", None]
    rows = score_texts(spark, examples, texts, str(tmp_path / "model")).collect()
    assert len(rows) == len(texts)
    assert all(abs(p - compute_expected_probability(text)) < 1e-8 for text, p in rows)


def test_scores_of_long_texts_stay_between_zero_and_one(spark, tmp_path):
    examples = [("a", True), ("b", False)]
    texts = ["a " * 5000, "b " * 5000]
    assert_rows_equal(
        score_texts(spark, examples, texts, str(tmp_path / "model")),
        zip(texts, [1.0, 0.0]),
    )


def test_empty_training_set_gives_uniform_probability(spark, tmp_path):
    assert_rows_equal(
        score_texts(spark, [], ["a"], str(tmp_path / "model")), [("a", 0.5)]
    )
