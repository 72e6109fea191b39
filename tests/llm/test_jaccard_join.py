import random

import pytest

from tallymill.llm import jaccard_join
from tallymill.llm.components import connected_components
from tallymill.llm.jaccard_join import (
    SimilarityConfig,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tallymill.llm.shingle_prefixes import compute_prefixes
from tallymill.sources.tables import create_local_table
from tests.llm import brute_force
from tests.llm.corpora import (
    make_dirty_documents,
    documents,
    replace_random_words,
    generate_text,
    words,
)
from tests.support import assert_rows_equal


def make_sample_texts() -> dict[int, str | None]:
    original = generate_text(1, 120)
    boilerplate = generate_text(2, 30)
    long_text = generate_text(3, 60_000)
    chain_words = words(4, 260)
    texts = [
        None,
        "",
        " \n",
        "",
        "one",
        "ONE",
        "one two",
        "one\ttwo ",
        "É",
        "é",
        "one\xa0two",
    ]
    texts += [
        long_text,
        replace_random_words(long_text, 1, 40),
        "x" * 100_000,
        "ha " * 500,
        "ha ha ha ha ha ha",
    ]
    texts += [replace_random_words(original, seed, seed % 5) for seed in range(60)]
    texts += [
        replace_random_words(generate_text(5, 150), seed, 1 + seed % 3)
        for seed in range(40)
    ]
    texts += [f"{boilerplate} {generate_text(100 + seed, seed)}" for seed in range(20)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 160, 7)]
    texts += [generate_text(200 + seed, 25, vocabulary=2) for seed in range(60)]
    doc_ids = random.Random(0).sample(range(-500, 500), len(texts))
    return dict(zip(doc_ids, texts))


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(4, 85),
        SimilarityConfig(5, 80, block_bytes=20_000),
        SimilarityConfig(1, 50, 1),
    ],
)
def test_near_duplicate_groups_match_brute_force(spark, similarity):
    texts = make_sample_texts()
    expected = brute_force.near_copy_groups(texts, similarity.width, similarity.percent)
    assert_rows_equal(
        find_near_duplicate_groups(make_dirty_documents(spark, texts), similarity),
        expected,
    )


def test_finds_all_similar_pairs_between_distinct_shingle_sets(spark):
    texts = make_sample_texts()
    shingle_sets = brute_force.build_shingle_sets(texts, 5)
    canonical_ids = {
        doc_id
        for doc_id in shingle_sets
        if doc_id
        == min(k for k in shingle_sets if shingle_sets[k] == shingle_sets[doc_id])
    }
    expected = [
        (a, b, intersection_size, union_size)
        for a, b, intersection_size, union_size in brute_force.links(shingle_sets, 80)
        if a in canonical_ids
        and (b in canonical_ids or intersection_size == union_size)
    ]
    assert_rows_equal(find_similar_pairs(documents(spark, texts.items())), expected)


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, generate_text(1, 103)),
        (2, generate_text(1, 88)),
        (3, generate_text(2, 103)),
        (4, generate_text(2, 87)),
    ]
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(4, 85)
    )
    assert_rows_equal(groups_df, [(1, 100, 1), (2, 85, 1), (3, 100, 3), (4, 84, 4)])


def test_prefix_orderings_differ_and_documents_without_shared_shingles_are_pruned(
    spark,
):
    docs = documents(
        spark,
        [
            (1, generate_text(1, 204)),
            (2, generate_text(1, 204)),
            (3, generate_text(2, 204)),
        ],
    )
    first, second, unique_doc = sorted(compute_prefixes(docs, 5, 80, 3, 1000).collect())
    assert (first.prefix, first.other_prefixes) == (
        second.prefix,
        second.other_prefixes,
    )
    assert len(first.prefix) == 41
    assert set(first.other_prefixes[0]) != set(first.other_prefixes[1])
    assert (unique_doc.n_unshared, unique_doc.prefix, unique_doc.text) == (
        200,
        None,
        None,
    )


def test_null_and_blank_texts_form_singleton_groups(spark):
    assert_rows_equal(
        find_near_duplicate_groups(documents(spark, [(1, None), (2, " ")])),
        [(1, 0, 1), (2, 0, 2)],
    )


def test_connected_components_of_chain_star_and_pair(spark):
    edges = (
        [(n, n + 1) for n in range(900)]
        + [(-9, -n) for n in range(10, 300)]
        + [(-1, -2)] * 2
    )
    expected = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    edges_df = create_local_table(spark, edges, "left bigint, right bigint")
    assert_rows_equal(connected_components(edges_df), expected.items())


def test_comparison_count_is_linear_for_large_near_duplicate_groups(spark, monkeypatch):
    """One group is a single connected component; the other's pairs fall just below the threshold."""
    pair_counts = []
    original_verify = jaccard_join._verified

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    near_duplicates = [
        (doc_id, replace_random_words(generate_text(1, 200), doc_id, 1))
        for doc_id in range(3000)
    ]
    below_threshold = {
        doc_id: replace_random_words(generate_text(2, 400), doc_id, 8)
        for doc_id in range(3000, 3300)
    }
    groups_df = find_near_duplicate_groups(
        documents(spark, [*near_duplicates, *below_threshold.items()])
    )
    expected = [(doc_id, 196, 0) for doc_id, _ in near_duplicates]
    assert_rows_equal(
        groups_df, expected + brute_force.near_copy_groups(below_threshold, 5, 80)
    )
    assert sum(pair_counts) < 5 * 3300
