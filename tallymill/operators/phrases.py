"""Word-cloud term counts: unigrams with merged variants, and bigram collocations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    log,
    lower,
    regexp_replace,
    struct,
    when,
)

from tallymill.operators.joins import broadcast_if_small, with_group_stats
from tallymill.sources.scratch import materialize

# Log-likelihood ratio above which a bigram is treated as a phrase.
MIN_PHRASE_SCORE = 30.0


def count_terms_and_phrases(
    df: DataFrame, tokens: str, min_score: float = MIN_PHRASE_SCORE
) -> DataFrame:
    """Build a term table with an ``is_phrase`` flag from ``sentiment`` and a token array column.

    Case variants are merged, as are plurals ending in ``s`` and their singulars; each term uses
    its most frequent singular spelling. A bigram is a phrase if it occurs within texts far more
    often than expected by chance, according to Dunning's log-likelihood ratio (1993). Phrase
    occurrences are subtracted from the counts of the individual words.
    """
    words = col(tokens)
    next_words = F.slice(words, 2, greatest(array_size(words), lit(0)))
    bigrams = inline(arrays_zip(words, next_words)).alias("word", "next_word")
    bigram_counts = df.select("sentiment", bigrams).groupBy(
        "sentiment", "word", "next_word"
    )
    bigram_counts = materialize(bigram_counts.agg(F.count("*").alias("n")))

    vocabulary_df = materialize(_merge_variants(bigram_counts))
    phrases_df = materialize(_find_phrases(bigram_counts, vocabulary_df, min_score))
    phrase_word_counts_df = (
        phrases_df.select(
            "sentiment", explode(array("root", "next_root")).alias("root"), "n"
        )
        .groupBy("sentiment", "root")
        .agg(F.sum("n").alias("used"))
    )
    standalone_count = (col("n") - coalesce("used", lit(0))).alias("n")
    unigrams_df = (
        vocabulary_df.join(phrase_word_counts_df, ["sentiment", "root"], "left")
        .select("sentiment", "term", standalone_count, lit(False).alias("is_phrase"))
        .filter(col("n") > 0)
    )
    return unigrams_df.union(phrases_df.select("sentiment", "term", "n", lit(True)))


def _stem_word(word_col: str) -> Column:
    """Lowercase a word and strip a trailing ``s``, unless it ends in ``ss``."""
    return regexp_replace(lower(word_col), r"(?<=[^s])s\z", "")


def _merge_variants(bigram_counts_df: DataFrame) -> DataFrame:
    word_counts_df = bigram_counts_df.groupBy("sentiment", "word").agg(
        F.sum("n").alias("n")
    )
    is_plural = lower("word") != col("root")
    canonical_spelling = F.min(struct(is_plural, -col("n"), "word"))["word"]
    return (
        word_counts_df.withColumn("root", _stem_word("word"))
        .groupBy("sentiment", "root")
        .agg(canonical_spelling.alias("term"), F.sum("n").alias("n"))
    )


def _find_phrases(
    bigram_counts_df: DataFrame, vocabulary_df: DataFrame, min_score: float
) -> DataFrame:
    word_stats_df = broadcast_if_small(
        with_group_stats(vocabulary_df, ["sentiment"], total=F.sum("n"))
    )
    first_word_df = word_stats_df.withColumnsRenamed({"term": "first", "n": "n_first"})
    second_word_df = word_stats_df.drop("total").withColumnsRenamed(
        {"root": "next_root", "term": "second", "n": "n_second"}
    )
    candidates_df = (
        bigram_counts_df.filter(isnotnull("next_word"))
        .groupBy(
            "sentiment",
            _stem_word("word").alias("root"),
            _stem_word("next_word").alias("next_root"),
        )
        .agg(F.sum("n").alias("n"))
        .join(first_word_df, ["sentiment", "root"])
        .join(second_word_df, ["sentiment", "next_root"])
    )
    counts = (
        col(name).cast("double") for name in ("n", "n_first", "n_second", "total")
    )
    term = concat_ws(" ", "first", "second").alias("term")
    phrases_df = candidates_df.filter(_g_statistic(*counts) > min_score)
    return phrases_df.select("sentiment", "root", "next_root", term, "n")


def _g_statistic(
    n_bigram: Column, n_first: Column, n_second: Column, total: Column
) -> Column:
    """Return the G statistic of a bigram's contingency table, or 0 without positive association."""

    def sum_xlogx(*counts: Column) -> Column:
        return sum(
            when(count > 0, count * log(count)).otherwise(0.0) for count in counts
        )

    cells = sum_xlogx(
        n_bigram,
        n_first - n_bigram,
        n_second - n_bigram,
        total - n_first - n_second + n_bigram,
        total,
    )
    marginals = sum_xlogx(n_first, total - n_first, n_second, total - n_second)
    return when(
        n_bigram * total > n_first * n_second, 2 * (cells - marginals)
    ).otherwise(0.0)
