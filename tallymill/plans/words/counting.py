"""Word counts without normalization: case and punctuation are preserved."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from tallymill.functions.text import words
from tallymill.operators.partitioning import repartition_if_small
from tallymill.operators.sketches import approx_frequent_items
from tallymill.sources.text_files import read_counts, read_lines, write_counts


def count_words(df: DataFrame, text_col: str) -> DataFrame:
    """Return each distinct ``word`` in a text column with its count ``n``."""
    return _explode_words(df, text_col).groupBy("word").agg(count("*").alias("n"))


def count_words_in_folder(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Count words in a folder of text files, write them to ``counts`` and return the output."""
    path = f"{output_folder}/counts"
    write_counts(count_words(read_lines(spark, input_folder), "line"), path)
    return read_counts(spark, path)


def merge_partial_counts(spark: SparkSession, path: str) -> DataFrame:
    """Sum the counts per word across files, skipping lines whose count is not an integer."""
    return read_counts(spark, path).groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(df: DataFrame, text_col: str, min_share: float = 0.002) -> DataFrame:
    """Find words with at least ``min_share`` of all occurrences, without counting rare words."""
    frequent_items = approx_frequent_items(
        _explode_words(repartition_if_small(df.select(text_col)), text_col),
        "word",
        min_share,
    )
    return frequent_items.withColumnRenamed("total", "total_words")


def _explode_words(df: DataFrame, text_col: str) -> DataFrame:
    return df.select(explode(words(col(text_col))).alias("word"))
