import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tallymill.operators import terms
from tallymill.operators.phrases import count_terms_and_phrases
from tallymill.sources.tables import create_local_table
from tests.support import assert_rows_equal

COUNTS = {
    "positive": {"aa": 10, "bb": 10, "cc": 10, "dd": 10, "up": 4},
    "negative": {"aa": 10, "bb": 10, "cc": 10, "dd": 2},
    "neutral": {"aa": 1, "so": 2},
}


def make_term_table(spark, counts):
    rows = [
        (sentiment, *item)
        for sentiment, term_counts in counts.items()
        for item in term_counts.items()
    ]
    return create_local_table(spark, rows, "sentiment string, term string, n bigint")


@pytest.mark.parametrize(
    "deviations, kept", [(1, ["dd", "dd", "so", "up"]), (2, ["so", "up"])]
)
def test_shared_term_is_kept_only_when_gap_exceeds_threshold(spark, deviations, kept):
    weighted_df = terms.add_term_weights(make_term_table(spark, COUNTS))
    assert_rows_equal(
        terms.filter_distinctive_terms(weighted_df, deviations, 1e-12).select("term"),
        zip(kept),
    )


def test_keeps_all_terms_when_none_are_shared(spark):
    weighted_df = terms.add_term_weights(
        make_term_table(spark, {"positive": {"a": 2, "b": 1}})
    )
    distinctive_df = terms.filter_distinctive_terms(weighted_df, 2, 1e-12)
    assert_rows_equal(
        distinctive_df, [("positive", "a", 2, 1.0), ("positive", "b", 1, 0.5)]
    )


def test_gap_statistics_count_each_shared_term_once(spark):
    stddev = math.sqrt(12)
    assert_rows_equal(
        terms.compute_gap_statistics(
            make_term_table(spark, COUNTS), deviations=1, tolerance=0
        ),
        [
            ("count", 4, 2.0, stddev, 2 + stddev, 1),
            ("weight", 4, 0.2, stddev / 10, 0.2 + stddev / 10, 1),
        ],
    )


def test_top_n_limit_is_applied_before_comparing_terms(spark):
    df = make_term_table(spark, COUNTS).withColumn("app", lit(1))
    for size, expected_terms in ((3, ["so"]), (5, ["dd", "dd", "so", "up"])):
        distinctive_df = terms.get_distinctive_top_terms(df, size, 1, 1e-9, ["app"])
        assert_rows_equal(distinctive_df.select("term"), zip(expected_terms))


def test_exclusive_terms_compare_only_top_terms(spark):
    counts = {
        "positive": {"b": 4, "a": 2, "z": 2},
        "negative": {"b": 9, "c": 3, "a": 1},
    }
    exclusive_df = terms.filter_exclusive_terms(
        terms.get_top_terms(make_term_table(spark, counts), size=2)
    )
    assert_rows_equal(
        exclusive_df, [("positive", "a", 2, 2, 0.5), ("negative", "c", 3, 2, 1 / 3)]
    )


def compute_entry_counts(spark, texts, **options):
    rows = [("positive", None if text is None else text.split()) for text in texts]
    df = create_local_table(spark, rows, "sentiment string, words array<string>")
    return count_terms_and_phrases(df, "words", **options).drop("sentiment")


def test_variants_normalize_to_most_common_singular_form(spark):
    texts = [
        "Cat",
        "Cat",
        "cat",
        "CATS",
        "CATS",
        "CATS",
        "news",
        "glass",
        "glas",
        "",
        None,
    ]
    expected = [
        ("Cat", 6, False),
        ("news", 1, False),
        ("glass", 1, False),
        ("glas", 1, False),
    ]
    assert_rows_equal(compute_entry_counts(spark, texts), expected)


def test_phrases_match_brute_force_likelihood_ratio_test(spark):
    rng = random.Random(9)
    choices = [f"w{i}" for i in range(30)] + ["ice cream", "ice", "new york"]
    texts = [" ".join(rng.choices(choices, k=6)) for _ in range(300)]
    word_counts = Counter(word for text in texts for word in text.split())
    bigram_counts = Counter(
        bigram for text in texts for bigram in zip(text.split(), text.split()[1:])
    )

    def log_likelihood(successes, trials, rate):
        return sum(
            n * math.log(p)
            for n, p in ((successes, rate), (trials - successes, 1 - rate))
            if n
        )

    def is_phrase(first, second):
        after_first = bigram_counts[first, second], word_counts[first]
        after_other = (
            word_counts[second] - after_first[0],
            word_counts.total() - after_first[1],
        )
        base_rate = word_counts[second] / word_counts.total()
        log_likelihood_ratio = sum(
            log_likelihood(successes, trials, successes / trials)
            - log_likelihood(successes, trials, base_rate)
            for successes, trials in (after_first, after_other)
        )
        return (
            after_first[0] / after_first[1] > base_rate and 2 * log_likelihood_ratio > 6
        )

    phrases = {bigram: n for bigram, n in bigram_counts.items() if is_phrase(*bigram)}
    assert {("ice", "cream"), ("new", "york")} < set(phrases)
    standalone_counts = word_counts - Counter(
        word for bigram, n in phrases.items() for word in bigram * n
    )
    expected = [(" ".join(bigram), n, True) for bigram, n in phrases.items()]
    expected += [(word, n, False) for word, n in standalone_counts.items()]
    assert_rows_equal(compute_entry_counts(spark, texts, min_score=6), expected)
