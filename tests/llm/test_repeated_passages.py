import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm.repeated_passages import remove_repeated_passages
from tallymill.llm.suffix_sort import (
    DIFFERENCE_COVER,
    COVER_PERIOD,
    iter_sorted_buckets,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    make_dirty_documents,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import assert_rows_equal


def noise(seed: int, length: int) -> str:
    return "".join(random.Random(seed).choices("abcdefghijklmnopqrstuvwxyz", k=length))


def make_sample_texts() -> dict[int, str | None]:
    passage = generate_text(1, 60)
    boilerplate = noise(2, 120)
    text_to_split = noise(3, 300)
    texts = [
        None,
        "",
        "short",
        "short",
        "a" * 200,
        "b" * 201,
        "c" * 5000,
        "ab" * 101,
        "\0" * 333,
    ]
    texts += [
        f"A{noise(4, 200)}B",
        f"C{noise(4, 200)}D",
        f"A{noise(5, 199)}B",
        f"C{noise(5, 199)}",
    ]
    texts += [
        text_to_split[:150],
        text_to_split[150:],
        text_to_split,
        noise(6, 7) * 30,
        noise(7, 90) * 4,
    ]
    texts += [
        f"é{noise(8, 250)}é",
        f"©{noise(8, 250)}è",
        f"{noise(9, 210)} {noise(9, 210)}",
    ]
    texts += [
        f"{generate_text(10, 20_000)} {passage} {generate_text(11, 20_000)} {generate_text(10, 100)}"
    ]
    texts += [
        f"{noise(seed, 150)}{boilerplate}{noise(-seed - 99, 150)}"
        for seed in range(20, 50)
    ]
    texts += [replace_random_words(passage, seed, seed % 3) for seed in range(30)]
    return dict(enumerate(texts))


@pytest.mark.parametrize("size, max_anchor_runs", [(200, 2000), (200, 2), (13, 2000)])
def test_passage_removal_matches_brute_force(spark, size, max_anchor_runs):
    texts = make_sample_texts()
    result_df = remove_repeated_passages(
        make_dirty_documents(spark, texts), size, max_anchor_runs
    )
    assert_rows_equal(result_df, brute_force.remove_duplicate_passages(texts, size))


def test_detects_duplicate_passage_across_chunk_boundary(spark):
    long_text = noise(1, 2_500_000)
    start = 2**20 - 150
    result_df = remove_repeated_passages(
        documents(spark, [(1, long_text), (2, long_text[start : start + 400])])
    )
    assert_rows_equal(
        result_df.select("doc_id", "spans"),
        [(1, [(start, start + 400)]), (2, [(0, 400)])],
    )


def test_text_without_duplicate_passages_is_unchanged(spark):
    result_df = remove_repeated_passages(documents(spark, [(1, noise(1, 900))]))
    assert_rows_equal(result_df, [(1, 900, [], noise(1, 900).encode())])


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % COVER_PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(COVER_PERIOD))


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.sampled_from([b"\0", b"\0" * 70, b"\xff", b"ab" * 90, b"a" * 150]),
        max_size=12,
    ),
    st.sampled_from([16, 100, 10_000]),
)
def test_concatenated_buckets_form_suffix_array(fragments, bucket_size):
    text = b"".join(fragments)
    buckets = iter_sorted_buckets(
        np.frombuffer(text, np.uint8), np.arange(len(text)), bucket_size
    )
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert np.concatenate(list(buckets)).tolist() == expected
