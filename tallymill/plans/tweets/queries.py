"""Reports and jobs over the ``tweets`` and ``stop_words`` tables in a data directory.

A tweet's terms are its lowercased tokens after English stop word removal and text cleaning.
Terms are extracted only from positive and negative tweets, and rows are not deduplicated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from tallymill.functions.social import clean_text, extract_emoticons
from tallymill.functions.text import words
from tallymill.operators import custom, terms
from tallymill.operators.partitioning import repartition_if_small
from tallymill.operators.tokens import StopList
from tallymill.plans.tweets import callbacks, export, model, vocabulary
from tallymill.sources.scratch import make_scratch_path
from tallymill.sources.tables import read_table


def tweet_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tweets as CSV and load that export into a typed table.

    Returns ``tweet_id``, ``sentiment``, ``posted_at``, ``user_name`` and ``tweet_text``.
    Unparseable timestamps and empty strings become null; all other text is preserved exactly,
    including line breaks. Any malformed records are written to a quarantine table.
    """
    scratch_dir = make_scratch_path(spark, "tweets")
    export.write_export(
        repartition_if_small(_read_tweets(spark, data_dir)), f"{scratch_dir}/export"
    )
    return export.load_export(spark, f"{scratch_dir}/export", f"{scratch_dir}/table")


def tweet_remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from each tweet and count how many were removed.

    Columns: ``tweet_id``, ``kept_text``, ``n_removed``. Matching is case-insensitive, but a word
    with attached punctuation is a different token and is kept.
    """
    filtered_df = _load_stop_list(spark, data_dir).filter_text(
        _read_tweet_texts(spark, data_dir), "tweet_text", words
    )
    return filtered_df.select("tweet_id", "kept_text", "n_removed")


def tweet_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip URLs, mentions and punctuation from each tweet and move its emoticons to the end.

    Emoticons are a strong sentiment signal and would otherwise be stripped with the punctuation.
    ``clean_text`` preserves case, hashtags, emoji and stop words.
    """
    cleaned_text = clean_text(col("tweet_text")).alias("clean_text")
    return _read_tweet_texts(spark, data_dir).select("tweet_id", cleaned_text)


def tweet_emoticons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the emoticons from each tweet, numbered in order of appearance.

    Columns: ``tweet_id``, ``polarity``, ``emoticon_no``, ``emoticon``. These are exactly the
    matches that text cleaning extracts, including false positives such as the ``8p`` in ``8pm``.
    """
    exploded_emoticons = posexplode(extract_emoticons(col("tweet_text"))).alias(
        "emoticon_no", "emoticon"
    )
    emoticons_df = _read_tweets(spark, data_dir).select(
        "tweet_id", "polarity", exploded_emoticons
    )
    return emoticons_df.withColumn("emoticon_no", col("emoticon_no") + 1)


def tweet_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and weight of each term per sentiment.

    Columns: ``sentiment``, ``term``, ``n``, ``weight``. Weights are normalised to a maximum of 1
    per sentiment, so classes of different sizes can be compared.
    """
    return vocabulary.compute_term_weights(
        _read_tweets(spark, data_dir), _load_stop_list(spark, data_dir)
    )


def tweet_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 terms by weight for each sentiment.

    The result is the input for a word cloud: ``sentiment``, ``term``, ``n``, ``rank_no`` and
    ``weight``.
    """
    term_counts = vocabulary.compute_term_counts(
        _read_tweets(spark, data_dir), _load_stop_list(spark, data_dir)
    )
    return terms.get_top_terms(term_counts)


def tweet_term_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the frequencies of terms that occur in both positive and negative tweets.

    Each ``term`` has its two counts, its ``count_gap`` and ``weight_gap``, and flags for whether
    each gap is more than two standard deviations above the mean gap.
    """
    return vocabulary.compare_sentiment_terms(
        _read_tweets(spark, data_dir), _load_stop_list(spark, data_dir)
    )


def tweet_gap_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the frequency gaps of terms shared by both sentiments.

    Returns one row each for the ``count`` gap and the ``weight`` gap, with ``shared_terms``,
    ``mean_gap``, ``std_gap``, the two-sigma ``gap_limit`` and the number of terms ``over_limit``.
    """
    return vocabulary.summarize_term_gaps(
        _read_tweets(spark, data_dir), _load_stop_list(spark, data_dir)
    )


def tweet_terms_by_count_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 terms per sentiment, excluding those with similar raw counts in both.

    This removes common words, which dominate both word clouds and carry no sentiment signal.
    Columns: ``sentiment``, ``term``, ``n``, ``rank_no``.
    """
    tweets = _read_tweets(spark, data_dir)
    stop_list = _load_stop_list(spark, data_dir)
    return vocabulary.find_distinctive_top_terms(tweets, stop_list, gap="count")


def tweet_exclusive_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return terms that are among the 200 most frequent for one sentiment but not the other.

    This is coarser than gap-based filtering but needs no threshold. Columns: ``sentiment``,
    ``term``, ``n``, ``weight``.
    """
    return vocabulary.find_exclusive_top_terms(
        _read_tweets(spark, data_dir), _load_stop_list(spark, data_dir)
    )


def tweet_term_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the count, weight and filter outcome of selected terms for each sentiment.

    ``outcome`` gives the reason a term is excluded from the distinctive terms: it is ``absent``,
    ``too_short`` or ``common`` to both sentiments. Otherwise it is ``kept``.
    """
    lookup_terms = ["now", "jatri", "loska", "riza", "liwa", "the", "u", ":)"]
    return vocabulary.look_up_terms(
        _read_tweets(spark, data_dir), _load_stop_list(spark, data_dir), lookup_terms
    )


def topic_cloud_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``tweet_cloud_phrases`` for ``topic_tweets``, which has many plurals and phrases."""
    tweets = read_table(spark, data_dir, "topic_tweets")
    return vocabulary.build_word_cloud_entries(tweets, _load_stop_list(spark, data_dir))


def tweet_cloud_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 word cloud entries per sentiment: merged word variants and bigrams.

    Columns: ``sentiment``, ``term``, ``n``, ``is_phrase``, ``rank_no``, ``weight``. Numbers,
    single letters and stop words are excluded.
    """
    return vocabulary.build_word_cloud_entries(
        _read_tweets(spark, data_dir), _load_stop_list(spark, data_dir)
    )


def tweet_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sentiment model on an 80/20 split of the tweets and score the holdout set.

    Each held-out tweet has its ``polarity`` label, ``p_positive`` and the ``predicted`` polarity.
    The model is saved so that it can score new tweets later.
    """
    return model.train_and_score(
        _read_tweets(spark, data_dir), make_scratch_path(spark, "sentiment_model")
    )


def approx_vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct word and user counts, per sentiment and overall.

    ``n_tweets`` is exact. ``distinct_words`` and ``distinct_users`` have a standard error of
    0.8% and are computed without shuffling the vocabulary.
    """
    return vocabulary.estimate_vocabulary_sizes(_read_tweets(spark, data_dir))


def custom_text_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse repeated characters with a Python function, applied per value and per batch.

    ``by_value`` and ``by_chunk`` are equal: ``awwww!!!`` becomes ``aww!!`` in both.
    """
    text = col("tweet_text")
    return _read_tweet_texts(spark, data_dir).select(
        "tweet_id",
        custom.map_values(text, callbacks.shorten_runs).alias("by_value"),
        custom.map_chunks(text, callbacks.shorten_runs_in_chunk).alias("by_chunk"),
    )


def tweet_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the user mentions from each tweet by flat-mapping a Python generator."""
    return custom.flat_map(
        _read_tweet_texts(spark, data_dir), callbacks.mentions, callbacks.MENTION_SCHEMA
    )


def custom_map_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hashtag statistics with a Python mapper and reducer.

    Each lowercased ``hashtag`` has its ``uses`` and ``positive_uses`` counts, and the
    ``first_tweet_id`` and ``last_tweet_id`` in which it appears.
    """
    mapper = callbacks.hashtag_uses
    reducer = callbacks.merge_uses
    return custom.map_reduce(
        _read_tweet_texts(spark, data_dir), mapper, reducer, callbacks.HASHTAG_SCHEMA
    )


def _read_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tweets")


def _read_tweet_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        _read_tweets(spark, data_dir).select("tweet_id", "polarity", "tweet_text")
    )


def _load_stop_list(spark: SparkSession, data_dir: str) -> StopList:
    return vocabulary.build_english_stop_list(read_table(spark, data_dir, "stop_words"))
