"""Commands for analysing app reviews and plain text files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.terms import WORD_CLOUD_SIZE
from tallymill.plans.reviews import vocabulary
from tallymill.plans.words import counting
from tallymill.sources.tables import create_local_table, read_with_table_schema
from tallymill.sources.text_files import read_lines


def review_terms(
    spark: SparkSession,
    reviews: str,
    stop_words: str,
    *,
    brand: Sequence[str] = (),
    deviations: float = vocabulary.DEFAULT_NUM_STDDEVS,
    size: int = WORD_CLOUD_SIZE,
    nouns_only: bool = False,
) -> DataFrame:
    """Find the terms that distinguish each app's positive, neutral and negative reviews.

    STOP_WORDS is a text file with one entry per line; --brand adds app names to the stop list.
    """
    brand_terms_df = create_local_table(spark, zip(brand), "word string")
    stop_list = vocabulary.read_stop_list(stop_words, brand_terms_df)
    reviews_df = read_with_table_schema(spark, reviews, "app_reviews")
    return vocabulary.get_distinctive_terms(
        reviews_df, stop_list, deviations, size, nouns_only
    )


def word_count(spark: SparkSession, texts: str, output: str) -> DataFrame:
    """Count the words in a directory of text files and write the counts sorted by word."""
    return counting.count_words_in_folder(spark, texts, output)


def frequent_words(
    spark: SparkSession, texts: str, *, min_share: float = 0.002
) -> DataFrame:
    """Estimate counts for words that make up at least --min-share of a directory of text files."""
    return counting.frequent_words(read_lines(spark, texts), "line", min_share)


def merge_counts(spark: SparkSession, counts: str) -> DataFrame:
    """Sum partial word counts from tab-separated files."""
    return counting.merge_partial_counts(spark, counts)
