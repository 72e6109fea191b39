"""Term frequencies by sentiment, and terms that distinguish positive from negative texts.

A term table has the columns ``sentiment``, ``term`` and ``n`` (the occurrence count). A term's
``weight`` is its ``n`` divided by the maximum ``n`` for its sentiment. A term shared by positive
and negative texts has a *gap*: the absolute difference between its two weights or its two counts.
A gap is an outlier if it exceeds the *limit*: the mean gap, plus ``deviations`` population
standard deviations, plus a ``tolerance`` that prevents floating-point error from flagging a gap
equal to the limit.

``scope_cols`` lists additional grouping columns, such as an app. Each group is processed
independently.
"""

from collections.abc import Iterable, Sequence
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    equal_null,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from tallymill.functions.numbers import stddev_upper_bound
from tallymill.functions.sentiment import NEGATIVE, POSITIVE, SENTIMENTS
from tallymill.operators.joins import with_group_stats
from tallymill.operators.ranking import top_n_per_group
from tallymill.sources.scratch import materialize_with_metrics
from tallymill.sources.tables import create_local_table

# Number of terms shown in a word cloud.
WORD_CLOUD_SIZE = 200

Gap = Literal["weight", "count"]


def explode_terms(
    df: DataFrame, tokens: Column, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Return an unaggregated term table with one row per lowercased token."""
    exploded_df = df.select(*scope_cols, "sentiment", explode(tokens).alias("term"))
    return exploded_df.withColumns({"term": lower("term"), "n": lit(1)})


def count_terms(occurrences_df: DataFrame, scope_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``explode_terms`` output to one row per sentiment and term. Supports streaming."""
    return occurrences_df.groupBy(*scope_cols, "sentiment", "term").agg(
        F.sum("n").alias("n")
    )


def add_term_weights(terms_df: DataFrame) -> DataFrame:
    """Add ``weight`` to a term table containing the full vocabulary."""
    max_exprs = {
        sentiment: F.max(_value_for_sentiment(sentiment, "n"))
        for sentiment in SENTIMENTS
    }
    materialized_df, max_counts = materialize_with_metrics(terms_df, **max_exprs)
    weights = (
        _value_for_sentiment(sentiment, "n") / lit(n)
        for sentiment, n in max_counts.items()
    )
    return materialized_df.withColumn("weight", coalesce(*weights))


def get_top_terms(
    terms_df: DataFrame, size: int = WORD_CLOUD_SIZE, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the most frequent terms per sentiment, with ``rank_no`` and ``weight`` in that list.

    Ties are broken by term, in code point order.
    """
    group_cols = [*scope_cols, "sentiment"]
    top_df = top_n_per_group(terms_df, group_cols, [desc("n"), "term"], size)
    return top_df.withColumn(
        "weight", col("n") / F.max("n").over(Window.partitionBy(*group_cols))
    )


def filter_exclusive_terms(
    terms_df: DataFrame, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Keep the rows of a term table whose term appears under only one sentiment."""
    sentiment_count = count("*").over(Window.partitionBy(*scope_cols, "term"))
    return (
        terms_df.withColumn("_lists", sentiment_count)
        .filter(col("_lists") == 1)
        .drop("_lists")
    )


def compare_shared_terms(
    terms_df: DataFrame, deviations: float, tolerance: float
) -> DataFrame:
    """Return one row per shared term, with both counts, both gaps and their outlier flags.

    ``terms_df`` may be unaggregated.
    """
    shared_df = _flag_gap_outliers(terms_df, deviations, tolerance).filter(
        isnotnull("count_gap")
    )
    return shared_df.select(
        "term",
        "n_positive",
        "n_negative",
        "count_gap",
        "weight_gap",
        "over_count_limit",
        "over_weight_limit",
    )


def compute_gap_statistics(
    terms_df: DataFrame, deviations: float, tolerance: float
) -> DataFrame:
    """Return the mean, standard deviation, limit and outlier count for each ``gap`` type."""
    gap_stats = (
        struct(
            lit(gap).alias("gap"),
            count(f"{gap}_gap").alias("shared_terms"),
            avg(f"{gap}_gap").alias("mean_gap"),
            stddev_pop(f"{gap}_gap").alias("std_gap"),
            F.max(f"{gap}_limit").alias("gap_limit"),
            count_if(f"over_{gap}_limit").alias("over_limit"),
        )
        for gap in get_args(Gap)
    )
    flagged_df = _flag_gap_outliers(terms_df, deviations, tolerance)
    return flagged_df.agg(array(*gap_stats).alias("kinds")).select(inline("kinds"))


def filter_distinctive_terms(
    terms_df: DataFrame, deviations: float, tolerance: float, gap: Gap = "weight"
) -> DataFrame:
    """Return the weighted vocabulary, excluding shared terms whose gap is not an outlier.

    Unshared terms are kept, and a shared term with an outlier gap is kept under both sentiments.
    ``terms_df`` may be unaggregated.
    """
    is_distinctive = isnull("count_gap") | col(f"over_{gap}_limit")
    sentiment_structs = (
        struct(
            lit(sentiment).alias("sentiment"),
            "term",
            col(f"n_{sentiment}").alias("n"),
            col(f"weight_{sentiment}").alias("weight"),
        )
        for sentiment in SENTIMENTS
    )
    distinctive_df = _flag_gap_outliers(terms_df, deviations, tolerance).filter(
        is_distinctive
    )
    return distinctive_df.select(inline(array(*sentiment_structs))).filter(
        isnotnull("n")
    )


def get_selected_term_stats(
    terms_df: DataFrame,
    selected_terms: Iterable[str],
    deviations: float,
    tolerance: float,
) -> DataFrame:
    """Return a positive and a negative row per selected term, with zeros where it does not occur.

    ``is_common`` flags the terms that ``filter_distinctive_terms`` removes.
    """
    unique_terms = sorted(set(selected_terms))
    flagged_df = _flag_gap_outliers(terms_df, deviations, tolerance).filter(
        col("term").isin(unique_terms)
    )
    sentiment_structs = (
        struct(
            lit(sentiment).alias("sentiment"),
            "term",
            zeroifnull(f"n_{sentiment}").alias("n"),
            zeroifnull(f"weight_{sentiment}").alias("weight"),
            equal_null("over_weight_limit", lit(False)).alias("is_common"),
        )
        for sentiment in (POSITIVE, NEGATIVE)
    )
    selected_df = create_local_table(
        terms_df.sparkSession, zip(unique_terms), "term string"
    )
    return selected_df.join(broadcast(flagged_df), "term", "left").select(
        inline(array(*sentiment_structs))
    )


def get_distinctive_top_terms(
    terms_df: DataFrame,
    size: int,
    deviations: float,
    tolerance: float,
    scope_cols: Sequence[str],
) -> DataFrame:
    """Return each scope's top terms, excluding shared terms whose weight gap is not an outlier.

    Only the terms returned by ``get_top_terms`` are compared. Each scope then has at most
    ``3 * size`` rows regardless of input size, so window functions are safe to use.
    """
    top_df = (
        get_top_terms(terms_df, size, scope_cols)
        .drop("rank_no")
        .repartition(*scope_cols)
    )
    term_window = Window.partitionBy(*scope_cols, "term")
    scope_window = Window.partitionBy(*scope_cols)
    pos_weight, neg_weight = (
        F.max(_value_for_sentiment(s, "weight")).over(term_window)
        for s in (POSITIVE, NEGATIVE)
    )
    # Take the gap from the positive row only, so each shared term is counted once.
    gap = _value_for_sentiment(POSITIVE, "_gap")
    limit = avg(gap).over(scope_window) + deviations * stddev_pop(gap).over(
        scope_window
    )
    return (
        top_df.withColumn("_gap", F.abs(pos_weight - neg_weight))
        .withColumn("_limit", limit + tolerance)
        .filter(isnull("_gap") | (col("_gap") > col("_limit")))
        .drop("_gap", "_limit")
    )


def _value_for_sentiment(sentiment: str, column: str) -> Column:
    """Return the column's value for rows with the given sentiment, and null otherwise."""
    return when(col("sentiment") == sentiment, col(column))


def _pivot_by_sentiment(terms_df: DataFrame) -> DataFrame:
    """Pivot to one row per term, with its count and weight per sentiment and its gaps if shared."""
    counts_df = terms_df.groupBy("term").agg(
        *(F.sum(_value_for_sentiment(s, "n")).alias(f"n_{s}") for s in SENTIMENTS)
    )
    counts_df, max_counts = materialize_with_metrics(
        counts_df, **{s: F.max(f"n_{s}") for s in SENTIMENTS}
    )
    weights = {f"weight_{s}": col(f"n_{s}") / lit(max_counts[s]) for s in SENTIMENTS}
    gaps = {
        "count_gap": F.abs(col("n_positive") - col("n_negative")),
        "weight_gap": F.abs(col("weight_positive") - col("weight_negative")),
    }
    return counts_df.withColumns(weights).withColumns(gaps)


def _flag_gap_outliers(
    terms_df: DataFrame, deviations: float, tolerance: float
) -> DataFrame:
    """Add ``over_count_limit`` and ``over_weight_limit`` to the ``_pivot_by_sentiment`` output."""
    with_limits_df = with_group_stats(
        _pivot_by_sentiment(terms_df),
        [],
        count_limit=stddev_upper_bound(col("count_gap"), deviations) + tolerance,
        weight_limit=stddev_upper_bound(col("weight_gap"), deviations) + tolerance,
    )
    return with_limits_df.withColumns(
        {
            "over_count_limit": col("count_gap") > col("count_limit"),
            "over_weight_limit": col("weight_gap") > col("weight_limit"),
        }
    )
