import random

import pytest

from tallymill.functions import names, social, text
from tallymill.functions.sentiment import polarity_sentiment, star_sentiment
from tests import brute_force
from tests.brute_force import NBSP
from tests.support import evaluate_column_function


def test_words_matches_python_split(spark):
    all_chars = "x".join(chr(code_point) for code_point in range(1, 0x3100))
    assert evaluate_column_function(spark, text.words, [all_chars, "", None]) == [
        all_chars.split(),
        [],
        None,
    ]


def test_strip_matches_python_strip(spark):
    values = [f"{NBSP}\t a  b\N{IDEOGRAPHIC SPACE}\n", "\x1c", "\N{ZERO WIDTH SPACE}a"]
    assert evaluate_column_function(spark, text.strip, values) == [
        value.strip() for value in values
    ]


def test_lower_words_uses_full_unicode_case_mapping(spark):
    value = "İstanbul ΟΔΟΣ STRAẞE Éa"
    assert evaluate_column_function(spark, text.lower_words, [value]) == [
        value.lower().split()
    ]


def test_letter_runs_splits_on_digits_and_symbols(spark):
    assert evaluate_column_function(spark, text.letter_runs, ["앱v2가_좋다😀é"]) == [
        ["앱v", "가", "좋다", "é"]
    ]


def test_split_lines_flattens_paragraphs(spark):
    assert evaluate_column_function(
        spark, text.split_lines, [["a\nb\n", "c"]], "array<string>"
    ) == [["a", "b", "", "c"]]


@pytest.mark.parametrize(
    "pattern, matching",
    [
        ("a%", ["Alpha", "alpha", "a\\b"]),
        ("å%", ["åsa"]),
        ("_SA", ["Åsa", "åsa"]),
        ("%\\%", ["a\\b"]),
    ],
)
def test_ascii_ilike_ignores_ascii_case_only(spark, pattern, matching):
    values = ["Alpha", "alpha", "Åsa", "åsa", "a\\b", ""]
    results = evaluate_column_function(
        spark, lambda col: text.ascii_ilike(col, pattern), values
    )
    assert [value for value, is_match in zip(values, results) if is_match] == matching


def test_strip_footnotes_matches_non_greedily_within_a_line(spark):
    cases = {
        "A[1] B[n 2]": "A B",
        "[a[b]c]": "c]",
        "[a\nb]": "[a\nb]",
        "[a\rb] ": " ",
        "[": "[",
    }
    assert evaluate_column_function(spark, names.strip_footnotes, cases) == list(
        cases.values()
    )


def test_repair_name_normalizes_separators(spark):
    # These malformed names are synthetic test data.
    cases = {
        "St.Ives": "St Ives",
        "St. Ives": "St. Ives",
        "U.S.A.": "U S A.",
        f"{NBSP * 2}New{NBSP * 2}Land\r": "New Land",
        f"Côté{NBSP * 2}Sud": "CôtéSud",
        f"Far{NBSP * 3}Isle{NBSP}": "Far Isle",
    }
    assert evaluate_column_function(spark, names.repair_name, cases) == list(
        cases.values()
    )


def test_clean_text_preserves_emoticons_hashtags_and_case(spark):
    # These posts are synthetic test data.
    cases = {
        "@kim Nice :) day... http://a.example/c #sun": "Nice day #sun :)",
        "tea &amp; cake at 8pm": "tea cake at m 8p",
        "awww nice &nbsp; ^^^": "a &nbsp ^^^",
        "...": "",
        None: None,
    }
    assert evaluate_column_function(spark, social.clean_text, cases) == list(
        cases.values()
    )


def test_clean_text_matches_reference_on_random_input(spark):
    fragments = [
        *"http www www. @ & amp &amp &lt &quot; gt :) :- 8 p D x T_ T ^ ~_~ < 3 o _".split(),
        *". ; ' [ ] # 한 a é ² 😀 —".split(),
        *map(
            chr,
            [0x20, 0x20, 0x0A, 0x0D, 0x1C, 0x85, 0xA0, 0x301, 0x200B, 0x2028, 0xFEFF],
        ),
    ]
    rng = random.Random(1)
    posts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    assert evaluate_column_function(spark, social.clean_text, posts) == list(
        map(brute_force.clean_text, posts)
    )


def test_polarity_and_stars_map_to_sentiment_labels(spark):
    polarity_labels = evaluate_column_function(
        spark, polarity_sentiment, [0, 2, 4, 1, None], "int"
    )
    assert polarity_labels == ["negative", "neutral", "positive", None, None]
    star_labels = evaluate_column_function(spark, star_sentiment, range(7), "int")
    assert star_labels == [
        None,
        "negative",
        "negative",
        "neutral",
        "neutral",
        "positive",
        None,
    ]
