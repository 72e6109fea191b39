"""Text spans, represented as rows of ``doc_id``, zero-based ``start`` and exclusive ``end``."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_sort,
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tallymill.llm.corpus import prepare_for_text_join, select_texts

CONTEXT_CHARS = 48


@dataclass(frozen=True)
class RegexSearch:
    """A regex ``pattern`` and a cheaper prefilter, ``hint``, that must match any text it matches."""

    pattern: str
    hint: str


def find_matches(texts: DataFrame, searches: Mapping[str, RegexSearch]) -> DataFrame:
    """Return the leftmost, non-overlapping matches of each search, with the columns of ``texts``.

    ``text`` is replaced by ``kind``, ``value``, ``start`` and ``end`` in code points, and the
    context ``before`` and ``after``, which stops at any adjacent match of the same kind. Spark has
    no function that returns all match offsets, so they are computed as a running sum of the match
    and gap lengths.
    """
    passthrough_cols = [name for name in texts.columns if name != "text"]
    hints = sorted({search.hint for search in searches.values()})

    def extract_matches_and_gaps(kind: str, search: RegexSearch) -> Column:
        values = regexp_extract_all("text", lit(search.pattern), 0).alias("values")
        gaps = split("text", search.pattern).alias("gaps")
        has_match = col("hinted")[hints.index(search.hint)] & col("text").rlike(
            search.pattern
        )
        return when(has_match, struct(lit(kind).alias("kind"), values, gaps))

    def build_match_struct(value: Column, index: Column) -> Column:
        gap = col("gaps")[index]
        next_gap = col("gaps")[index + 1]
        context_chars = lit(CONTEXT_CHARS)
        return struct(
            index.alias("index"),
            value.alias("value"),
            (length(gap) + length(value)).alias("advance"),
            right(gap, context_chars).alias("before"),
            left(next_gap, context_chars).alias("after"),
        )

    end = (
        F.sum("advance")
        .over(Window.partitionBy("doc_id", "kind").orderBy("index"))
        .cast("int")
    )
    return (
        texts.withColumn("hinted", array(*(col("text").rlike(hint) for hint in hints)))
        .select(
            *passthrough_cols,
            inline(array(*map(extract_matches_and_gaps, searches, searches.values()))),
        )
        .select(
            *passthrough_cols, "kind", inline(transform("values", build_match_struct))
        )
        .withColumns({"start": end - length("value"), "end": end})
        .drop("index", "advance")
    )


def build_keyword_pattern(words: str) -> str:
    """Build a case-insensitive, whole-word regex that matches any of the space-separated words."""
    return rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words.split())})(?!\p{{L}})"


def redact(docs: DataFrame, spans: DataFrame, marker: str = "[REDACTED]") -> DataFrame:
    """Return ``doc_id`` and ``text`` for all documents, replacing each merged span with ``marker``."""
    text = array_join(split_around_spans(col("text"), col("spans")), marker).alias(
        "text"
    )
    return with_merged_spans(select_texts(docs), spans).select("doc_id", text)


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    window = Window.partitionBy("doc_id").orderBy("start", "end")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", col("start") > max_previous_end)
        .withColumn("island", count_if("after_gap").over(window))
        .groupBy("doc_id", "island")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("island")
    )


def with_merged_spans(
    texts: DataFrame, spans: DataFrame, how: str = "left"
) -> DataFrame:
    """Add a ``spans`` column holding the sorted array of each document's merged spans."""
    sorted_spans = array_sort(collect_list(struct("start", "end"))).alias("spans")
    spans_by_doc = prepare_for_text_join(
        merge_spans(spans).groupBy("doc_id").agg(sorted_spans)
    )
    return texts.join(spans_by_doc, "doc_id", how).withColumn(
        "spans", coalesce("spans", array())
    )


def split_around_spans(content: Column, spans: Column) -> Column:
    """Return the parts of a string or binary column before, between and after the merged spans."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(content))
    return zip_with(
        starts, ends, lambda start, end: substring(content, start + 1, end - start)
    )
