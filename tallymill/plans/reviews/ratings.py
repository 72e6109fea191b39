"""Sampling and sentiment aggregation based on star ratings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, count_if, desc, when

from tallymill.functions.sentiment import NEGATIVE, NEUTRAL, POSITIVE, star_sentiment
from tallymill.operators.partitioning import estimated_bytes
from tallymill.operators.ranking import get_latest_per_key, top_n_per_group

# Maximum reviews to sample per star rating, totaling 400 per sentiment.
QUOTAS = {5: 400, 4: 200, 3: 200, 2: 200, 1: 200}

# About 500 input tasks. Up to this size, one task can merge all their partial top-N for an app.
_SALTING_THRESHOLD_BYTES = 64 * 1024**3


def sample_by_quota(
    reviews: DataFrame, quotas: Mapping[int, int] = QUOTAS
) -> DataFrame:
    """Sample each app's latest reviews up to a per-score quota; add ``rank_no`` and ``sentiment``.

    The data may be heavily skewed toward one app. Each input task keeps only its local top N, and
    for large tables these partial results are first merged in salted buckets.
    """
    score = col("score")
    latest_reviews = top_n_per_group(
        reviews.filter(score.isin(list(quotas))),
        ["app_id", "score"],
        [desc("reviewed_at"), desc("review_id")],
        max(quotas.values()),
        salted=estimated_bytes(reviews) > _SALTING_THRESHOLD_BYTES,
    )
    quota = coalesce(*(when(score == stars, n) for stars, n in quotas.items()))
    return latest_reviews.filter(col("rank_no") <= quota).withColumn(
        "sentiment", star_sentiment(score)
    )


def aggregate_sentiment_by_version(reviews: DataFrame) -> DataFrame:
    """Aggregate sentiment counts and mean score per app version, using each review's last edit."""
    ratings = reviews.select(
        "review_id", "reviewed_at", "app_id", "app_version", "score"
    )
    sentiment = star_sentiment(col("score"))
    return (
        get_latest_per_key(ratings, ["review_id"], ["reviewed_at"])
        .filter(sentiment.isNotNull())
        .fillna({"app_version": "unknown"})
        .groupBy("app_id", "app_version")
        .agg(
            count("*").alias("reviews"),
            *(
                count_if(sentiment == s).alias(f"n_{s}")
                for s in (POSITIVE, NEUTRAL, NEGATIVE)
            ),
            avg("score").alias("avg_score"),
        )
    )
