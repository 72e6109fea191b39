"""Term frequency analysis comparing positive and negative tweets."""

from collections.abc import Iterable

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    lower,
    posexplode_outer,
    struct,
    when,
)

from tallymill.functions.sentiment import (
    NEGATIVE,
    POLARITY,
    POSITIVE,
    polarity_sentiment,
)
from tallymill.functions.social import clean_text, clean_tokens, split_for_cleaning
from tallymill.functions.text import lower_words, matches, words
from tallymill.operators import terms
from tallymill.operators.partitioning import repartition_if_small
from tallymill.operators.phrases import count_terms_and_phrases
from tallymill.operators.sketches import distinct_sketch, merger
from tallymill.operators.tokens import StopList
from tallymill.sources.tables import create_local_table
from tallymill.sources.text_files import read_lines

# A shared term is distinctive if its gap is this many standard deviations above the mean gap.
DEFAULT_NUM_STDDEVS = 2.0
_TOLERANCE = 1e-12


def build_english_stop_list(stop_words: DataFrame) -> StopList:
    """Build a case-insensitive stop list from the ``en`` entries of a stop-word table."""
    return StopList(stop_words.filter(col("list_name") == "en"), fold_case=True)


def read_stop_list(spark: SparkSession, path: str | None = None) -> StopList:
    """Read lowercase stop words from a text file, one per line, or use Spark's English list."""
    if path:
        return StopList(read_lines(spark, path, "word"), fold_case=True)
    default_stop_words = StopWordsRemover.loadDefaultStopWords("english")
    return StopList(
        create_local_table(spark, zip(default_stop_words), "word string"),
        fold_case=True,
    )


def compute_term_counts(tweets: DataFrame, stop_list: StopList) -> DataFrame:
    """Count terms per sentiment in positive and negative tweets. Supports streaming input.

    Stop words are removed before the text is cleaned, while ``don't`` is still one token. A stop
    word adjacent to punctuation is therefore retained.
    """
    return terms.count_terms(_extract_term_occurrences(tweets, stop_list))


def compute_term_weights(tweets: DataFrame, stop_list: StopList) -> DataFrame:
    """Return ``compute_term_counts`` output with each term's weight within its sentiment."""
    return terms.add_term_weights(compute_term_counts(tweets, stop_list))


def compare_sentiment_terms(
    tweets: DataFrame, stop_list: StopList, num_stddevs: float = DEFAULT_NUM_STDDEVS
) -> DataFrame:
    """Return the terms shared by both sentiments, with their gaps and an outlier flag."""
    return terms.compare_shared_terms(
        _extract_term_occurrences(tweets, stop_list), num_stddevs, _TOLERANCE
    )


def summarize_term_gaps(
    tweets: DataFrame, stop_list: StopList, num_stddevs: float = DEFAULT_NUM_STDDEVS
) -> DataFrame:
    """Compute summary statistics of the shared terms' gaps, to help tune ``num_stddevs``."""
    return terms.compute_gap_statistics(
        _extract_term_occurrences(tweets, stop_list), num_stddevs, _TOLERANCE
    )


def find_distinctive_top_terms(
    tweets: DataFrame,
    stop_list: StopList,
    num_stddevs: float = DEFAULT_NUM_STDDEVS,
    size: int = terms.WORD_CLOUD_SIZE,
    gap: terms.Gap = "weight",
) -> DataFrame:
    """Return each sentiment's most frequent terms, excluding those used similarly by both.

    Single-character terms count toward the statistics but are excluded from the result.
    """
    occurrences = _extract_term_occurrences(tweets, stop_list)
    distinctive_terms = terms.filter_distinctive_terms(
        occurrences, num_stddevs, _TOLERANCE, gap
    )
    return terms.get_top_terms(distinctive_terms.filter(length("term") > 1), size).drop(
        "weight"
    )


def look_up_terms(
    tweets: DataFrame,
    stop_list: StopList,
    selected_terms: Iterable[str],
    num_stddevs: float = DEFAULT_NUM_STDDEVS,
) -> DataFrame:
    """Return ``n``, ``weight`` and ``outcome`` per selected term and sentiment, even if unused.

    The outcome is ``absent``, ``too_short``, ``common`` or ``kept``, following the rules of
    ``find_distinctive_top_terms``. Weights and the gap threshold use the full vocabulary.
    """
    term_stats = terms.get_selected_term_stats(
        _extract_term_occurrences(tweets, stop_list),
        selected_terms,
        num_stddevs,
        _TOLERANCE,
    )
    outcome = (
        when(col("n") == 0, "absent")
        .when(length("term") == 1, "too_short")
        .when(col("is_common"), "common")
        .otherwise("kept")
    )
    return term_stats.withColumn("outcome", outcome).drop("is_common")


def find_exclusive_top_terms(
    tweets: DataFrame, stop_list: StopList, size: int = terms.WORD_CLOUD_SIZE
) -> DataFrame:
    """Return the terms that rank among the most frequent for only one sentiment."""
    top_terms = terms.get_top_terms(compute_term_counts(tweets, stop_list), size)
    return terms.filter_exclusive_terms(top_terms).drop("rank_no")


def build_word_cloud_entries(
    tweets: DataFrame, stop_list: StopList, size: int = terms.WORD_CLOUD_SIZE
) -> DataFrame:
    """Return each sentiment's top words and phrases, with plurals and case variants merged.

    Cleaning exposes stop words that were adjacent to punctuation, so the list is applied twice.
    """
    filtered = stop_list.filter_text(_select_polar_texts(tweets), "text", words)
    cleaned = filtered.select("sentiment", clean_text(col("kept_text")).alias("text"))
    tokenized = stop_list.remove_from(
        cleaned, "text", _tokenize_for_word_cloud, "words"
    )
    return terms.get_top_terms(count_terms_and_phrases(tokenized, "words"), size)


def estimate_vocabulary_sizes(tweets: DataFrame) -> DataFrame:
    """Count tweets and estimate distinct words and authors, per sentiment and for ``all``.

    The tweets are scanned once; the overall totals come from merging the HyperLogLog sketches.
    """
    sentiment = coalesce(polarity_sentiment(col("polarity")), lit("unknown"))
    tokens = repartition_if_small(
        tweets.select("polarity", "user_name", "tweet_text")
    ).select(
        sentiment.alias("sentiment"),
        "user_name",
        posexplode_outer(lower_words(col("tweet_text"))).alias("position", "word"),
    )
    is_first_token = coalesce("position", lit(0)) == 0
    sketches = tokens.groupBy("sentiment", merger()).agg(
        count_if(is_first_token).alias("n_tweets"),
        distinct_sketch(col("word")).alias("words"),
        distinct_sketch(when(is_first_token, col("user_name"))).alias("users"),
    )
    return (
        sketches.withColumn("sentiment", explode(array("sentiment", lit("all"))))
        .groupBy("sentiment")
        .agg(
            F.sum("n_tweets").alias("n_tweets"),
            hll_sketch_estimate(hll_union_agg("words")).alias("distinct_words"),
            hll_sketch_estimate(hll_union_agg("users")).alias("distinct_users"),
        )
    )


def filter_polar_tweets(tweets: DataFrame) -> DataFrame:
    """Return the tweets labelled positive or negative."""
    return tweets.filter(col("polarity").isin(POLARITY[POSITIVE], POLARITY[NEGATIVE]))


def _select_polar_texts(tweets: DataFrame) -> DataFrame:
    sentiment = polarity_sentiment(col("polarity"))
    return repartition_if_small(
        filter_polar_tweets(tweets)
        .select(sentiment, "tweet_text")
        .toDF("sentiment", "text")
    )


def _extract_term_occurrences(tweets: DataFrame, stop_list: StopList) -> DataFrame:
    """Extract term occurrences from positive and negative tweets, before the final aggregation.

    Cleaning costs far more than counting, so raw words are pre-aggregated and each distinct word
    is cleaned once. A streaming query can aggregate only once, so it cleans every tweet instead.
    """
    texts = _select_polar_texts(tweets)
    tokens = clean_tokens(col("kept_text"))
    if texts.isStreaming:
        return terms.explode_terms(stop_list.filter_text(texts, "text", words), tokens)

    def count_for_sentiment(sentiment: str) -> Column:
        n = count_if(col("sentiment") == sentiment)
        return struct(lit(sentiment).alias("sentiment"), n.alias("n"))

    raw_word_counts = (
        texts.withColumn("text", explode(split_for_cleaning(col("text"))))
        .groupBy("text")
        .agg(
            array(count_for_sentiment(POSITIVE), count_for_sentiment(NEGATIVE)).alias(
                "uses"
            )
        )
    )
    return (
        stop_list.filter_text(raw_word_counts, "text", words)
        .select("uses", explode(tokens).alias("token"))
        .select(inline("uses"), lower("token").alias("term"))
        .filter(col("n") > 0)
    )


def _tokenize_for_word_cloud(text: Column) -> Column:
    """Extract tokens of two or more letters, digits or underscores, excluding plain numbers."""
    return matches(text, r"(?U)(?<!\d)(?!\d++(?!\w))[a-z\w]{2,}")
