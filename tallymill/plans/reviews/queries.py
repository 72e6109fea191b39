"""Review queries over the ``app_reviews`` and ``stop_words`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, coalesce, col, lit

from tallymill.functions.text import letter_runs
from tallymill.operators.nouns import extract_nouns
from tallymill.operators.partitioning import repartition_if_small
from tallymill.operators.tokens import StopList
from tallymill.plans.reviews import ratings, vocabulary
from tallymill.sources.tables import read_table


def review_quota_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample each app's latest reviews up to a quota per star rating, labeled by sentiment.

    The quotas, 400 for five stars and 200 for each other rating, give all three sentiment classes
    the same maximum size. ``rank_no`` starts at the latest review.
    """
    sample = ratings.sample_by_quota(_read_reviews(spark, data_dir))
    passthrough_cols = ["review_id", "reviewed_at", "app_version", "review"]
    return sample.select("app_id", "score", "rank_no", *passthrough_cols, "sentiment")


def review_sentiment_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sentiment counts and the average score for each app version.

    Columns: ``app_id``, ``app_version``, ``reviews``, ``n_positive``, ``n_neutral``,
    ``n_negative``, ``avg_score``. Edited reviews are deduplicated to their latest revision.
    """
    return ratings.aggregate_sentiment_by_version(_read_reviews(spark, data_dir))


def review_filter_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words and brand terms from each review, and count the removed tokens.

    Tokens are runs of letters and must match a stop list entry exactly. An app's own name is
    removed because it would dominate every term ranking. Columns: ``review_id``, ``reviewed_at``,
    ``kept_text``, ``n_removed``.
    """
    stop_list = _load_stop_list(spark, data_dir)
    filtered = stop_list.filter_text(
        _read_review_texts(spark, data_dir), "review", letter_runs
    )
    return filtered.select("review_id", "reviewed_at", "kept_text", "n_removed")


def review_noun_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each review's Korean nouns in order, with their suffixes stripped.

    Particles would otherwise split one noun's count across many tokens. ``nouns`` is
    space-separated, and ``n_nouns`` is the noun count.
    """
    return _extract_noun_lists(_read_review_texts(spark, data_dir))


def prose_review_nouns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract nouns from ``prose_reviews`` as ``review_noun_extraction`` does.

    Verbs and adverbs are dropped.
    """
    return _extract_noun_lists(
        repartition_if_small(read_table(spark, data_dir, "prose_reviews"))
    )


def review_noun_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent nouns that distinguish each app's positive, neutral and negative reviews.

    Columns: ``app_id``, ``sentiment``, ``term``, ``n``, ``weight``. Each list starts from the 200
    most frequent nouns of the app's quota sample.
    """
    stop_list = _load_stop_list(spark, data_dir)
    return vocabulary.get_distinctive_terms(
        _read_reviews(spark, data_dir), stop_list, nouns_only=True
    )


def _extract_noun_lists(reviews: DataFrame) -> DataFrame:
    return extract_nouns(reviews, "review", keep_text=False).select(
        "review_id",
        "reviewed_at",
        array_join("nouns", " ").alias("nouns"),
        coalesce(array_size("nouns"), lit(0)).alias("n_nouns"),
    )


def _read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_reviews")


def _read_review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        _read_reviews(spark, data_dir).select("review_id", "reviewed_at", "review")
    )


def _load_stop_list(spark: SparkSession, data_dir: str) -> StopList:
    stop_words = read_table(spark, data_dir, "stop_words")
    return StopList(stop_words.filter(col("list_name").isin("ko", "brand")))
