"""Commands for processing a tweet export: a headerless CSV file or a directory of such files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.terms import WORD_CLOUD_SIZE, Gap
from tallymill.plans.tweets import model as tweet_model
from tallymill.plans.tweets import vocabulary
from tallymill.plans.tweets.export import load_export, read_export


def tweet_load(
    spark: SparkSession, export: str, table: str, *, encoding: str = "UTF-8"
) -> DataFrame:
    """Load a tweet export (headerless CSV) into a typed table.

    Malformed records are written to TABLE/quarantine.
    """
    return load_export(spark, export, table, encoding)


def tweet_terms(
    spark: SparkSession,
    export: str,
    *,
    stop_words: str | None = None,
    deviations: float = vocabulary.DEFAULT_NUM_STDDEVS,
    size: int = WORD_CLOUD_SIZE,
    gap: Gap = "weight",
    multiline: bool = True,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Find the most frequent terms that distinguish positive from negative tweets.

    --stop-words is a text file with one lowercase word per line that replaces Spark's English
    list. If no tweet contains a line break, --no-multiline reads large files faster.
    """
    tweets_df = read_export(spark, export, multiline, encoding)
    stop_list = vocabulary.read_stop_list(spark, stop_words)
    return vocabulary.find_distinctive_top_terms(
        tweets_df, stop_list, deviations, size, gap
    )


def tweet_exclusive_terms(
    spark: SparkSession,
    export: str,
    *,
    stop_words: str | None = None,
    size: int = WORD_CLOUD_SIZE,
) -> DataFrame:
    """Find the terms that rank among the most frequent for one sentiment but not the other."""
    stop_list = vocabulary.read_stop_list(spark, stop_words)
    return vocabulary.find_exclusive_top_terms(
        read_export(spark, export), stop_list, size
    )


def tweet_weights(
    spark: SparkSession,
    export: str,
    *,
    stop_words: str | None = None,
    term: Sequence[str] = (),
) -> DataFrame:
    """Compute term counts and weights per sentiment, for all terms or those given with --term.

    With --term, the result also shows whether each term is distinctive and, if not, why.
    """
    tweets_df = read_export(spark, export)
    stop_list = vocabulary.read_stop_list(spark, stop_words)
    if term:
        return vocabulary.look_up_terms(tweets_df, stop_list, map(str.lower, term))
    return vocabulary.compute_term_weights(tweets_df, stop_list)


def tweet_cloud(
    spark: SparkSession,
    export: str,
    *,
    stop_words: str | None = None,
    size: int = WORD_CLOUD_SIZE,
) -> DataFrame:
    """Compute unigram and bigram weights for each sentiment's word cloud."""
    stop_list = vocabulary.read_stop_list(spark, stop_words)
    return vocabulary.build_word_cloud_entries(
        read_export(spark, export), stop_list, size
    )


def tweet_train(spark: SparkSession, export: str, model: str) -> DataFrame:
    """Train and save a sentiment model, then score the 20 percent holdout set."""
    return tweet_model.train_and_score(read_export(spark, export), model)


def tweet_score(spark: SparkSession, export: str, model: str) -> DataFrame:
    """Score tweets with a saved sentiment model."""
    return tweet_model.predict(read_export(spark, export), model)
