import pytest

from tallymill.functions.text import words
from tallymill.operators.tokens import StopList
from tallymill.sources.tables import create_local_table
from tests.support import assert_rows_equal

parametrize_max_inline = pytest.mark.parametrize(
    "max_inline", [100, 1], ids=["inline", "joined"]
)


def filter_stop_words(spark, texts, stop_words, **options):
    stop_list = StopList(
        create_local_table(spark, zip(stop_words), "word string"), **options
    )
    return stop_list.filter_text(
        create_local_table(spark, zip(texts), "text string"), "text", words
    )


@parametrize_max_inline
def test_preserves_order_and_case_of_remaining_words(spark, max_inline):
    expected = [
        ("The Zoo, the,  THE end end", "Zoo, the, end end", 2),
        ("the", "", 1),
        ("the", "", 1),
        ("ÉT a b", "a b", 1),
        (" ", "", 0),
        (None, None, 0),
    ]
    stop_words = ["the", "the", "ét", "a b", "b ", None]
    texts = [text for text, _, _ in expected]
    assert_rows_equal(
        filter_stop_words(
            spark, texts, stop_words, fold_case=True, max_inline=max_inline
        ),
        expected,
    )


@parametrize_max_inline
def test_matching_is_case_sensitive_by_default(spark, max_inline):
    filtered_df = filter_stop_words(
        spark, ["App app it's \\"], ["App", "it's", "\\"], max_inline=max_inline
    )
    assert_rows_equal(filtered_df.drop("text"), [("app", 3)])


def test_empty_stop_list_removes_nothing(spark):
    assert_rows_equal(filter_stop_words(spark, ["a b"], []), [("a b", "a b", 0)])
