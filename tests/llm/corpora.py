"""Synthetic text generators and document DataFrames with edge-case rows and columns."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallymill.sources.tables import create_local_table

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = """
    a anchor block content count digest domain draw end group item_id kept kind label n_tokens path
    row salt score size spans start value weight words
""".split()


def words(seed: int, count: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    syllables = "ba de ki lo mu na po ri su té".split()
    word_ids = (str(rng.randrange(vocabulary)) for _ in range(count))
    return ["".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids]


def generate_text(seed: int, count: int, vocabulary: int = 5000) -> str:
    return " ".join(words(seed, count, vocabulary))


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return the text with `num_replacements` randomly chosen words replaced."""
    tokens = text.split()
    for index in random.Random(seed).sample(range(len(tokens)), num_replacements):
        tokens[index] = f"edit{seed}x{index}"
    return " ".join(tokens)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_table(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def make_dirty_documents(
    spark: SparkSession, texts: dict[int, str | None]
) -> DataFrame:
    """Build a DataFrame that matches `texts` after dropping null IDs and deduplicating by ID.

    The last row is duplicated three times: unchanged, with a null text and with a null ID.
    """
    doc_id, text = list(texts.items())[-1]
    rows = [*texts.items(), (doc_id, text), (doc_id, None), (None, text)]
    return with_conflicting_columns(documents(spark, rows))
