"""Token lookups and stop word removal against word lists of any size."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    isnotnull,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode_outer,
    sha1,
    sort_array,
    struct,
    substring,
    to_json,
    when,
    zeroifnull,
)

from tallymill.operators.joins import broadcast_if_small
from tallymill.sources.scratch import materialize

Tokenizer = Callable[[Column], Column]

# Maximum number of stop words to inline in the query plan as a literal set.
MAX_INLINE_WORDS = 10_000


def aggregate_tokens(
    df: DataFrame,
    text_col: str,
    tokenize: Tokenizer,
    lexicon_df: DataFrame,
    agg_expr: Column,
    fold_case: bool = False,
    keep_text: bool = True,
) -> DataFrame:
    """Add ``agg_expr``, an aliased aggregate over each text's tokens and their lexicon entries.

    The aggregate can reference ``position``, ``token`` and the columns of the single lexicon row
    whose ``word`` equals the token; lexicon columns are null for unmatched tokens. A text without
    tokens yields one null token. Tokens are grouped by a surrogate row ID, so duplicate texts do
    not cause skew. The IDs are materialized first so that task retries cannot change them.

    If ``keep_text`` is false, non-null texts are returned as empty strings. The other columns
    then become grouping keys, which avoids joining the result back to the input.
    """
    indexed_df = materialize(df.withColumn("_row", monotonically_increasing_id()))
    group_cols = ["_row"] if keep_text else indexed_df.columns
    tokenized_df = indexed_df.withColumns(
        {"_all": tokenize(col(text_col)), text_col: when(isnotnull(text_col), "")}
    )
    tokens_df = tokenized_df.select(
        *group_cols, posexplode_outer("_all").alias("position", "token")
    )
    join_key = lower("token") if fold_case else col("token")
    aggregated_df = (
        tokens_df.join(lexicon_df, join_key == col("word"), "left")
        .groupBy(*group_cols)
        .agg(agg_expr)
    )
    return (
        indexed_df.join(aggregated_df, "_row") if keep_text else aggregated_df
    ).drop("_row")


def collect_in_token_order(value: Column) -> Column:
    """Collect a text's non-null values in token order. For use with ``aggregate_tokens``."""
    indexed_value = when(value.isNotNull(), struct("position", value.alias("value")))
    return sort_array(collect_list(indexed_value))["value"]


def coalesce_empty_tokens(tokens: Column, text: Column) -> Column:
    """Replace null ``tokens`` with an empty array. Return null if ``text`` is null."""
    return when(text.isNotNull(), coalesce(tokens, array()))


class StopList:
    """Stop word filter built from a DataFrame with a ``word`` column.

    With ``fold_case``, tokens are lowercased for comparison; the stop words are used as given.
    Up to ``max_inline`` words are inlined in the query plan as a set, which avoids a shuffle.
    Longer lists are joined to the tokens, with the same result.
    """

    def __init__(
        self,
        words_df: DataFrame,
        fold_case: bool = False,
        max_inline: int = MAX_INLINE_WORDS,
    ):
        non_null_df = words_df.select("word").dropna()
        self._words = non_null_df.distinct()
        self._fold_case = fold_case
        head_rows = non_null_df.take(max_inline + 1)
        if len(head_rows) > max_inline:
            head_rows = self._words.take(max_inline + 1)
        self._inline = (
            sorted({row.word for row in head_rows})
            if len(head_rows) <= max_inline
            else None
        )

    def remove_from(
        self, df: DataFrame, text_col: str, tokenize: Tokenizer, output_col: str
    ) -> DataFrame:
        """Remove stop words, adding the remaining tokens as ``output_col`` and ``n_removed``.

        The remaining tokens are unchanged and in their original order. Null text yields null
        tokens and an ``n_removed`` of 0.
        """
        if self._inline is not None:
            filtered_tokens = F.filter("_tokens", self._is_kept)
        elif df.isStreaming:
            df = self._join_to_stream(df, tokenize(col(text_col)))
            filtered_tokens = coalesce_empty_tokens(
                array_compact("_kept"), col(text_col)
            )
        else:
            lexicon_df = broadcast_if_small(self._words)
            unmatched_tokens = collect_in_token_order(
                when(isnull("word"), col("token"))
            ).alias("_kept")
            df = aggregate_tokens(
                df, text_col, tokenize, lexicon_df, unmatched_tokens, self._fold_case
            )
            filtered_tokens = coalesce_empty_tokens(col("_kept"), col(text_col))
        removed_count = coalesce(array_size("_tokens") - array_size(output_col), lit(0))
        filtered_df = df.withColumn("_tokens", tokenize(col(text_col))).withColumn(
            output_col, filtered_tokens
        )
        return filtered_df.withColumn("n_removed", removed_count).drop(
            "_tokens", "_kept"
        )

    def filter_text(
        self, df: DataFrame, text_col: str, tokenize: Tokenizer
    ) -> DataFrame:
        """Add ``kept_text``, the remaining tokens joined by single spaces, and ``n_removed``."""
        filtered_df = self.remove_from(df, text_col, tokenize, "kept_text")
        return filtered_df.withColumn("kept_text", array_join("kept_text", " "))

    def _join_to_stream(self, df: DataFrame, tokens: Column) -> DataFrame:
        """Add ``_kept``, the token array with stop words replaced by null.

        A streaming aggregation would be stateful, so the joined tokens are regrouped with
        ``applyInArrow`` over hash buckets of each micro-batch, keyed by a hash of the source row.
        """
        row_struct = struct("*")
        position = zeroifnull("position")
        keyed_df = df.select(row_struct, sha1(to_json(row_struct)), tokens).toDF(
            "row", "key", "all"
        )
        join_key = lower("token") if self._fold_case else col("token")
        masked_df = (
            keyed_df.select("*", posexplode_outer("all").alias("position", "token"))
            .select("key", position, "token", when(position == 0, col("row")))
            .toDF("key", "position", "token", "row")
            .join(broadcast_if_small(self._words), join_key == col("word"), "left")
            .withColumn("token", when(isnull("word"), col("token")))
            .withColumn("bucket", substring("key", 1, 3))
        )
        schema = masked_df.select(
            "row", array("token").alias("_kept")
        ).schema.toNullable()
        regrouped_df = masked_df.groupBy("bucket").applyInArrow(
            _group_tokens_by_row, schema
        )
        return regrouped_df.select("row.*", "_kept")

    def _is_kept(self, token: Column) -> Column:
        return ~(lower(token) if self._fold_case else token).isin(self._inline)


def _group_tokens_by_row(tokens: pa.Table) -> pa.Table:
    """Return each ``row`` with its ordered token list.

    Duplicate rows have the same key and tokens, so the tokens are deduplicated first.
    """
    source_rows = tokens.filter(tokens["row"].is_valid())
    distinct_tokens = tokens.group_by(
        ["key", "position", "token"], use_threads=False
    ).aggregate([])
    distinct_tokens = distinct_tokens.sort_by(
        [("key", "ascending"), ("position", "ascending")]
    )
    start_indices = np.flatnonzero(np.asarray(distinct_tokens["position"]) == 0)
    offsets = np.append(start_indices, len(distinct_tokens))
    token_lists = pa.ListArray.from_arrays(
        offsets, distinct_tokens["token"].combine_chunks()
    )
    list_indices = pc.index_in(
        source_rows["key"], distinct_tokens["key"].take(start_indices)
    )
    return pa.table(
        {"row": source_rows["row"], "_kept": token_lists.take(list_indices)}
    )
