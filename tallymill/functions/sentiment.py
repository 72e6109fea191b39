"""Mappings from polarity codes and star ratings to sentiment classes."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

POSITIVE, NEUTRAL, NEGATIVE = SENTIMENTS = ("positive", "neutral", "negative")

# The polarity code of each class in a tweet export.
POLARITY = {NEGATIVE: 0, NEUTRAL: 2, POSITIVE: 4}


def polarity_sentiment(polarity: Column) -> Column:
    """Map a polarity code to its sentiment class, or to null if the code is unknown."""
    return coalesce(
        *(when(polarity == code, label) for label, code in POLARITY.items())
    )


def star_sentiment(stars: Column) -> Column:
    """Map a star rating to a sentiment: 5 positive, 3-4 neutral, 1-2 negative, otherwise null."""
    return (
        when(stars == 5, POSITIVE)
        .when(stars.between(3, 4), NEUTRAL)
        .when(stars.between(1, 2), NEGATIVE)
    )
