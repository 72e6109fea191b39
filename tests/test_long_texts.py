"""Test that very long texts are processed without truncation and in linear time.

All texts in this module are synthetic test data.
"""

from tallymill.functions import names, social, text
from tallymill.plans.tweets import vocabulary
from tests import brute_force
from tests.support import assert_rows_equal, evaluate_column_function, make_input_table

LONG_TEXTS = [
    fragment * 200_000 + " end"
    for fragment in ("a", "7", " ", ". ", "^", "@", "w", "[", "한")
]


def test_tokenizes_and_cleans_long_texts(spark):
    assert evaluate_column_function(spark, text.words, LONG_TEXTS) == [
        value.split() for value in LONG_TEXTS
    ]
    cleaned = evaluate_column_function(spark, social.clean_text, LONG_TEXTS)
    assert cleaned == [brute_force.clean_text(value) for value in LONG_TEXTS]


def test_strip_and_strip_footnotes_handle_long_texts(spark):
    assert evaluate_column_function(spark, text.strip, LONG_TEXTS) == [
        value.strip() for value in LONG_TEXTS
    ]
    assert (
        evaluate_column_function(spark, names.strip_footnotes, LONG_TEXTS) == LONG_TEXTS
    )


def test_word_cloud_includes_last_word_of_long_texts(spark):
    tweets_df = make_input_table(
        spark, "tweets", ({"polarity": 4, "tweet_text": t} for t in LONG_TEXTS)
    )
    entries_df = vocabulary.build_word_cloud_entries(
        tweets_df, vocabulary.read_stop_list(spark), size=1
    )
    assert_rows_equal(entries_df.select("term", "n"), [("end", len(LONG_TEXTS))])
