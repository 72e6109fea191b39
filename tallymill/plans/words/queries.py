"""Word count queries over the ``documents`` table of a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.partitioning import repartition_if_small
from tallymill.plans.words import counting
from tallymill.sources.tables import read_table


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each distinct word in the documents.

    A ``word`` is a whitespace-delimited token. Case and punctuation are preserved, so ``Go``,
    ``go`` and ``go,`` each have their own count ``n``.
    """
    return counting.count_words(
        repartition_if_small(read_table(spark, data_dir, "documents")), "text"
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that make up at least 0.2% of the documents, with estimated counts.

    Columns: ``word``, ``n_estimate`` and the exact ``total_words``. No word under 0.1% is
    reported. Only sketches are shuffled, regardless of vocabulary size.
    """
    return counting.frequent_words(read_table(spark, data_dir, "documents"), "text")
