"""Binary text classifier: multinomial naive Bayes over lowercased words, with add-one smoothing.

The model is a Parquet table of word counts, so its vocabulary need not fit on one machine.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    lit,
    log1p,
    rint,
    when,
)

from tallymill.functions.text import lower_words
from tallymill.operators.joins import broadcast_if_small
from tallymill.operators.tokens import aggregate_tokens
from tallymill.sources.stored import StoredTable

# The row with a null word holds the number of training documents in each class.
MODEL_SCHEMA = "word string, n_positive bigint, n_negative bigint"

# Log-likelihood ratios are summed in fixed point, so scores do not depend on summation order.
_FIXED_POINT_SCALE = 1e9


def train(
    examples: DataFrame, text_col: str, is_positive: Column, model_path: str
) -> None:
    """Count words per class in one pass and save the counts as the model."""
    tokens = array_append(
        lower_words(coalesce(text_col, lit(""))), lit(None).cast("string")
    )
    counts = (
        examples.select(is_positive.alias("is_positive"), explode(tokens).alias("word"))
        .groupBy("word")
        .agg(
            count_if("is_positive").alias("n_positive"),
            count_if(~col("is_positive")).alias("n_negative"),
        )
    )
    StoredTable(examples.sparkSession, model_path, MODEL_SCHEMA).replace(counts)


def score(
    df: DataFrame, text_col: str, model_path: str, keep_text: bool = True
) -> DataFrame:
    """Add ``p_positive`` using a saved model. Out-of-vocabulary words are ignored.

    See ``aggregate_tokens`` for ``keep_text``.
    """
    model_table = StoredTable(df.sparkSession, model_path, MODEL_SCHEMA)
    if not model_table.exists():
        raise FileNotFoundError(f"There is no model in {model_path}")
    model = model_table.read()
    is_word = col("word").isNotNull()
    totals = model.agg(
        count("word"),
        *(
            F.sum(when(condition, col(count_col)))
            for condition in (is_word, ~is_word)
            for count_col in ("n_positive", "n_negative")
        ),
    ).first()
    vocab_size, n_positive_words, n_negative_words, n_positive_docs, n_negative_docs = (
        total or 0 for total in totals
    )

    def log_likelihood(count_col: str, n_words: int) -> Column:
        return log1p(count_col) - math.log(max(n_words + vocab_size, 1))

    log_ratio = log_likelihood("n_positive", n_positive_words)
    log_ratio -= log_likelihood("n_negative", n_negative_words)
    scaled_log_ratio = (
        rint(log_ratio * _FIXED_POINT_SCALE).cast("bigint").alias("units")
    )
    lexicon = broadcast_if_small(model.filter(is_word).select("word", scaled_log_ratio))
    total = F.sum("units").alias("_units")
    scored = aggregate_tokens(
        df, text_col, lower_words, lexicon, total, keep_text=keep_text
    )

    prior_log_odds = math.log((n_positive_docs + 1) / (n_negative_docs + 1))
    log_odds = prior_log_odds + coalesce("_units", lit(0)) / _FIXED_POINT_SCALE
    return scored.withColumn("p_positive", 1 / (1 + exp(-log_odds))).drop("_units")
