"""Exact substring deduplication of long passages using a sharded suffix array.

Suffixes are partitioned into shards by anchor, which co-locates all suffixes with the same first
``min_bytes`` bytes. Each shard is sorted bucket by bucket with a difference cover, and adjacent
suffixes are compared byte for byte. Anchor hashes are used only for partitioning, so their
collisions cannot cause false matches.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    inline,
    lit,
    pmod,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from tallymill.llm.corpus import (
    estimate_num_partitions,
    group_by_partition_id,
    select_texts,
    write_intermediate_table,
)
from tallymill.llm.hashing import (
    sliding_uint64_view,
    concat_utf8_bytes,
    positions_within_groups,
)
from tallymill.llm.spans import split_around_spans, with_merged_spans
from tallymill.llm.suffix_runs import build_suffix_runs
from tallymill.llm.suffix_sort import iter_sorted_buckets
from tallymill.operators.joins import broadcast_if_small, lookup_join

_SHARD_BYTES = 4 * 1024 * 1024


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 200, max_anchor_runs: int = 2000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes of each document.

    A UTF-8 byte is removed if it is part of a substring of ``min_bytes`` bytes that also occurs at
    another position, in the same or another document. All occurrences are removed. Substrings
    never cross document boundaries. A span may end inside a character, so ``kept`` is binary.
    Nothing is removed from null, empty or short texts. Rows are deduplicated by ID, and rows with
    a null ID are dropped.

    An anchor with more than ``max_anchor_runs`` distinct runs is split to reduce skew. This
    affects performance only, not the result.
    """
    if min_bytes < 8:
        raise ValueError("A repeat must have at least 8 bytes")
    content = col("content")
    texts = select_texts(docs).select(
        "doc_id", col("text").cast("binary").alias("content")
    )
    anchor_sizes = [
        max(8, min_bytes - min_bytes * slack // 16) for slack in (12, 4, 1, 0)
    ]
    segments = _find_shared_anchor_segments(texts, min_bytes, anchor_sizes[0])
    runs_by_level = _split_hot_anchor_runs(
        segments, min_bytes, anchor_sizes, max_anchor_runs
    )
    repeats = write_intermediate_table(
        _find_repeated_spans(reduce(DataFrame.unionByName, runs_by_level), min_bytes)
    )
    remaining_text = array_join(
        split_around_spans(content, col("spans")).cast("array<string>"), ""
    )
    return with_merged_spans(texts, repeats).select(
        "doc_id",
        F.length(content).cast("bigint").alias("n_bytes"),
        "spans",
        remaining_text.cast("binary").alias("kept"),
    )


def _find_shared_anchor_segments(
    texts: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Return the text segments whose suffixes have an anchor that occurs more than once.

    Suffixes with a unique anchor cannot match anything, so their bytes are never shuffled.
    """
    full_texts = texts.withColumn("start", lit(0))
    runs = write_intermediate_table(
        build_suffix_runs(full_texts, min_bytes, anchor_bytes, with_content=False)
    )
    shared_anchors = (
        runs.groupBy("anchor")
        .agg(F.sum("occurrences").alias("total"))
        .filter("total > 1")
    )
    candidate_runs = lookup_join(
        runs, shared_anchors.select("anchor"), ["anchor"], "left_semi"
    )

    def extract_segment(span: Column) -> Column:
        length = span["end"] - span["start"] + min_bytes - 1
        content = substring("content", span["start"] + 1, length)
        return struct(span["start"].alias("start"), content.alias("content"))

    texts_with_spans = with_merged_spans(texts, candidate_runs, "inner")
    return texts_with_spans.select(
        "doc_id", inline(transform("spans", extract_segment))
    )


def _split_hot_anchor_runs(
    segments: DataFrame, min_bytes: int, anchor_sizes: list[int], max_anchor_runs: int
) -> Iterator[DataFrame]:
    """Split segments into runs, then re-split the runs of hot anchors using a longer anchor.

    A frequent line causes skew by giving the same anchor to suffixes that otherwise differ. The
    longest anchor covers all ``min_bytes`` bytes, so only matching suffixes can share it.
    """
    for anchor_bytes in anchor_sizes:
        runs = build_suffix_runs(segments, min_bytes, anchor_bytes, with_content=True)
        runs = write_intermediate_table(
            runs.withColumn("run", unhex(sha2("content", 256)))
        )
        distinct_run_counts = (
            runs.select("anchor", xxhash64("run")).distinct().groupBy("anchor").count()
        )
        hot_anchors = broadcast_if_small(
            distinct_run_counts.filter(col("count") > max_anchor_runs)
        )
        if anchor_bytes == min_bytes or hot_anchors.isEmpty():
            yield runs
            return
        yield runs.join(hot_anchors, "anchor", "left_anti")
        segments = runs.join(hot_anchors, "anchor", "left_semi")


def _find_repeated_spans(runs: DataFrame, min_bytes: int) -> DataFrame:
    """Return the repeated spans of each document.

    Identical runs are deduplicated and counted before sorting, and the result is joined back to
    every copy.
    """

    def find_shard_repeats(shard: pa.Table) -> pa.Table:
        return _find_repeats_in_shard(shard, min_bytes)

    num_shards = estimate_num_partitions(
        runs, runs.count() * min_bytes * 3 // 2, _SHARD_BYTES
    )
    distinct_runs = (
        runs.groupBy("anchor", "run", "content")
        .agg(count("*").alias("copies"))
        .withColumn("shard", pmod(F.hash("anchor"), num_shards))
    )
    by_shard = group_by_partition_id(distinct_runs, "shard", num_shards)
    repeats = by_shard.applyInArrow(
        find_shard_repeats, "run binary, first int, stop int"
    )
    start = col("start")
    return runs.join(repeats, "run").select(
        "doc_id",
        (start + col("first")).alias("start"),
        (start + col("stop")).alias("end"),
    )


def _find_repeats_in_shard(shard: pa.Table, min_bytes: int) -> pa.Table:
    """Return the byte ranges of each run that are covered by repeated suffixes."""
    data, offsets = concat_utf8_bytes(shard["content"])
    suffix_counts = np.diff(offsets) - min_bytes
    suffixes = np.repeat(offsets[:-1], suffix_counts) + positions_within_groups(
        suffix_counts
    )
    is_repeated = np.zeros(len(data), bool)
    is_repeated[suffixes] = np.repeat(np.asarray(shard["copies"]) > 1, suffix_counts)
    uint64_view = sliding_uint64_view(data)
    for sorted_suffixes in iter_sorted_buckets(data, suffixes):
        lower = sorted_suffixes[:-1]
        upper = sorted_suffixes[1:]
        for depth in (min_bytes - 8, *range(0, min_bytes - 8, 8)):
            is_equal = uint64_view[depth:][lower] == uint64_view[depth:][upper]
            if not is_equal.all():
                lower, upper = lower[is_equal], upper[is_equal]
        is_repeated[lower] = is_repeated[upper] = True
    boundaries = np.flatnonzero(np.diff(is_repeated, prepend=False))
    rows = np.searchsorted(offsets, boundaries[::2], side="right") - 1
    return pa.table(
        {
            "run": shard["run"].take(rows),
            "first": (boundaries[::2] - offsets[rows]).astype(np.int32),
            "stop": (boundaries[1::2] - offsets[rows] + min_bytes - 1).astype(np.int32),
        }
    )
