from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, when

from tallymill.llm.mixing import MixtureConfig, select_mixture
from tallymill.sources.tables import create_local_table
from tests.llm.corpora import with_conflicting_columns

# Document counts by (language, source). Each document has seven words.
COUNTS = {
    ("en", "forum"): 300,
    ("en", "blog"): 2,
    ("de", "forum"): 100,
    ("en", "novel"): 10,
    ("en", "spam"): 50,
    (None, None): 100,
}
RECIPE = MixtureConfig(
    domain_of_source={"forum": "web", "blog": "web", "spam": "web", "novel": "books"},
    weights={"web": 3, "books": 4, "*/en": 5, "web/en": 2, "*/*/spam": 0},
    total_tokens=1340,
    max_epochs=2,
)


@pytest.fixture(scope="module")
def docs(spark):
    leaves = [leaf for leaf, count in COUNTS.items() for _ in range(count)]
    rows = [(doc_id, "a b\tc\nd  e f g", *leaf) for doc_id, leaf in enumerate(leaves)]
    rows += [
        rows[0],
        (None, "no id", "en", "blog"),
        (-1, None, "en", "blog"),
        (-2, " ", "x", "y"),
    ]
    schema = "doc_id bigint, text string, lang string, source string"
    return with_conflicting_columns(create_local_table(spark, rows, schema))


@pytest.fixture(scope="module")
def mixture(docs):
    return select_mixture(docs, RECIPE).collect()


def sum_tokens_by_leaf(rows) -> dict:
    token_counts = Counter()
    for row in rows:
        token_counts[row.lang, row.source] += row.tokens_used
    return token_counts


def test_redistributes_unfilled_quota_to_siblings_before_ancestors(mixture):
    """Books fill only 140 of their 670-token quota, which raises the web quota to 900.

    Within the 600 tokens for English web, only blogs fall short, so forums absorb the shortfall.
    """
    assert sum_tokens_by_leaf(mixture) == {
        ("en", "novel"): 140,
        ("unknown", "unknown"): 300,
        ("de", "forum"): 300,
        ("en", "blog"): 28,
        ("en", "forum"): 572,
    }


def test_leaf_offsets_are_contiguous_and_epochs_are_reshuffled(mixture):
    rows_by_leaf = defaultdict(list)
    for row in sorted(mixture, key=lambda row: row.token_offset):
        rows_by_leaf[row.lang, row.source].append(row)
    for leaf_rows in rows_by_leaf.values():
        assert [row.token_offset for row in leaf_rows] == list(
            range(0, leaf_rows[0].quota, 7)
        )
        assert all(row.tokens_used == 7 for row in leaf_rows[:-1])
    novels = rows_by_leaf["en", "novel"]
    first_epoch, second_epoch = (
        [row.doc_id for row in novels if row.epoch == epoch] for epoch in (0, 1)
    )
    assert [row.epoch for row in novels] == [0] * 10 + [1] * 10
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)


def test_selection_depends_on_seed_but_not_partitioning(docs, mixture):
    assert sorted(select_mixture(docs.repartition(5), RECIPE).collect()) == sorted(
        mixture
    )
    reseeded = select_mixture(docs, replace(RECIPE, seed=1)).collect()
    assert {row.doc_id for row in reseeded} != {row.doc_id for row in mixture}


def test_oversized_budget_selects_entire_corpus_using_custom_token_counts(docs):
    token_count_col = when(col("source") == "blog", 3_000_000_000)
    rows = select_mixture(
        docs, MixtureConfig(total_tokens=10**13), tokens=token_count_col
    ).collect()
    assert sum_tokens_by_leaf(rows) == {("en", "blog"): 9_000_000_000}


@pytest.mark.parametrize("wrong", [{"weights": {"web": -1}}, {"max_epochs": 0}])
def test_rejects_invalid_config(wrong):
    with pytest.raises(ValueError):
        MixtureConfig(**wrong)
