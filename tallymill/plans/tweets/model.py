"""Naive Bayes classification of tweets as positive or negative."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tallymill.functions.sentiment import NEGATIVE, POLARITY, POSITIVE
from tallymill.operators import naive_bayes
from tallymill.operators.partitioning import repartition_if_small
from tallymill.plans.tweets.vocabulary import filter_polar_tweets


def train(tweets: DataFrame, model_dir: str) -> None:
    """Train a model on the positive and negative tweets and save it to ``model_dir``."""
    training_df = repartition_if_small(
        filter_polar_tweets(tweets).select("polarity", "tweet_text")
    )
    is_positive = col("polarity") == POLARITY[POSITIVE]
    naive_bayes.train(training_df, "tweet_text", is_positive, model_dir)


def predict(tweets: DataFrame, model_dir: str) -> DataFrame:
    """Score tweets with a saved model, returning ``p_positive`` and the ``predicted`` polarity."""
    input_df = repartition_if_small(tweets.select("tweet_id", "polarity", "tweet_text"))
    scored_df = naive_bayes.score(input_df, "tweet_text", model_dir, keep_text=False)
    is_predicted_positive = col("p_positive") >= 0.5
    predicted = when(is_predicted_positive, POLARITY[POSITIVE]).otherwise(
        POLARITY[NEGATIVE]
    )
    return scored_df.select(
        "tweet_id", "polarity", "p_positive", predicted.alias("predicted")
    )


def train_and_score(
    tweets: DataFrame, model_dir: str, holdout_modulus: int = 5
) -> DataFrame:
    """Hold out ids divisible by ``holdout_modulus``, train on the rest and score the holdout set.

    Splitting by id keeps duplicates of a tweet in the same split, which prevents data leakage.
    """
    is_held_out = col("tweet_id") % holdout_modulus == 0
    train(tweets.filter(~is_held_out), model_dir)
    return predict(filter_polar_tweets(tweets).filter(is_held_out), model_dir)
