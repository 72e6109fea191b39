from pyspark.sql.functions import length

from tallymill.llm.exact_dedup import find_duplicate_groups
from tests.llm import brute_force
from tests.llm.corpora import make_dirty_documents, documents, generate_text
from tests.support import assert_rows_equal

LONG_TEXT = generate_text(1, 100_000)
SHORT_TEXTS = [
    None,
    "",
    " ",
    "\t\n",
    "a b",
    "a \r\n\x0b\x0cb",
    "a\tb",
    " a b",
    "A b",
    "a\xa0b",
    "b a",
]
TEXTS = dict(
    zip(
        range(900, -900, -1),
        [*SHORT_TEXTS, LONG_TEXT, LONG_TEXT + "!", LONG_TEXT, *["hot  copy"] * 500],
    )
)


def test_duplicate_groups_match_brute_force(spark):
    docs = make_dirty_documents(spark, TEXTS)
    assert_rows_equal(
        find_duplicate_groups(docs), brute_force.find_exact_duplicate_groups(TEXTS)
    )


def test_hash_collisions_do_not_merge_distinct_texts_across_salts(spark):
    docs = documents(spark, TEXTS.items()).repartition(7)
    groups_df = find_duplicate_groups(
        docs, salts=3, digest=lambda content: length(content) % 2
    )
    assert_rows_equal(
        groups_df.drop("digest"),
        [row[:-1] for row in brute_force.find_exact_duplicate_groups(TEXTS)],
    )
