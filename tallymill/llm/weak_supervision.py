"""Weak supervision: learn from the votes of noisy labelers, without ground-truth labels.

Input rows have ``votes``, an array with 1 (positive), -1 (negative) or 0 (abstain) per labeler,
and ``features``, an array of strings. Only results of bounded size are collected to the driver.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, exp, lit, pmod, transform, xxhash64

from tallymill.llm.classifiers import sigmoid
from tallymill.llm.corpus import array_literal

# Pseudo-counts that give each labeler a prior accuracy of 80%.
_PRIOR_RIGHT, _PRIOR_VOTES = 8, 10
# Positive-class probability for a row on which all labelers abstain.
_ALL_ABSTAIN_PROBABILITY = 0.1
_FEATURE_BUCKETS = 4096


def estimate_reliabilities(
    df: DataFrame, n_labelers: int, iterations: int = 100
) -> np.ndarray:
    """Estimate each labeler's accuracy on non-abstaining votes by expectation-maximization.

    Uses the one-coin model of Dawid and Skene (1979). All rows contribute, but only through the
    counts of the 3 ** ``n_labelers`` possible vote combinations.
    """
    combinations = sorted(df.groupBy("votes").count().collect())
    votes = np.array([row.votes for row in combinations]).reshape(-1, n_labelers)
    counts = np.array([row["count"] for row in combinations])
    reliabilities = np.full(n_labelers, _PRIOR_RIGHT / _PRIOR_VOTES)
    for _ in range(iterations):
        posteriors = compute_posterior(votes, reliabilities)[:, None]
        expected_correct = counts @ (
            (votes > 0) * posteriors + (votes < 0) * (1 - posteriors)
        )
        reliabilities = (expected_correct + _PRIOR_RIGHT) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        # Clip so that a worse-than-chance labeler is nearly ignored rather than inverted.
        reliabilities = reliabilities.clip(0.55, 0.99)
    return reliabilities


def compute_posterior(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the positive-class probability for each row of votes."""
    log_odds = votes @ np.log(reliabilities / (1 - reliabilities))
    return np.where(votes.any(axis=1), sigmoid(log_odds), _ALL_ABSTAIN_PROBABILITY)


def train_classifier(
    df: DataFrame, reliabilities: np.ndarray, max_rows: int, steps: int = 200
) -> Column:
    """Fit a logistic regression from features to posteriors and return it as a column expression.

    Trains on at most ``max_rows`` distinct rows, sampled in hash order.
    """
    buckets = transform(
        "features", lambda name: pmod(F.hash(name), lit(_FEATURE_BUCKETS))
    )
    distinct_df = df.select("votes", buckets.alias("buckets")).distinct()
    sample = distinct_df.orderBy(xxhash64("votes", "buckets")).limit(max_rows).collect()
    weights = np.zeros(_FEATURE_BUCKETS)
    grad_sq_sum = np.full(_FEATURE_BUCKETS, 1.0)
    if sample:
        votes, feature_ids = (np.array(column) for column in zip(*sample))
        targets = compute_posterior(votes, reliabilities)
        for _ in range(steps):
            errors = np.repeat(
                sigmoid(weights[feature_ids].sum(axis=1)) - targets,
                feature_ids.shape[1],
            )
            grad = (
                np.bincount(feature_ids.ravel(), errors, _FEATURE_BUCKETS)
                + 0.05 * weights
            )
            grad_sq_sum += grad**2
            weights -= 0.5 * grad / np.sqrt(grad_sq_sum)
    weight_array = array_literal(weights.round(6).tolist(), "double")
    log_odds = aggregate(
        buckets, lit(0.0), lambda acc, bucket: acc + weight_array[bucket]
    )
    return 1 / (1 + exp(-log_odds))
