"""Split texts into runs of consecutive suffixes that belong to the same suffix array shard.

A suffix's *anchor* is its minimizer: the smallest hash among the fixed-length substrings of its
first ``min_bytes`` bytes. Suffixes that match in those bytes have the same anchor. Consecutive
suffixes usually do too, so a run of them can be shuffled as a single text segment.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallymill.llm.hashing import (
    GOLDEN_GAMMA,
    sliding_uint64_view,
    concat_utf8_bytes,
    positions_within_groups,
    slices,
)

# Cap the number of suffixes per run, since the anchor never changes in periodic text.
_MAX_RUN_LENGTH = 512
_SLICE_BYTES = 48 * 1024
# Longer texts are hashed in overlapping sections to bound memory usage.
_SECTION_BYTES = 1024 * 1024
_OUTPUT_BATCH_BYTES = 1024 * 1024
_RUN_SCHEMA = "doc_id bigint, start int, end int, anchor bigint, occurrences int"


def build_suffix_runs(
    segments: DataFrame, min_bytes: int, anchor_bytes: int, with_content: bool
) -> DataFrame:
    """Split each segment (``content`` bytes at offset ``start`` of document ``doc_id``) into runs.

    Each run has ``doc_id``, ``anchor``, and the ``start`` and ``end`` of its range of suffix
    offsets. Its ``content`` extends through the first ``min_bytes`` bytes of its last suffix.
    Suffixes shorter than ``min_bytes`` are excluded. ``occurrences`` is 2 if the run may contain
    its anchor more than once, and 1 otherwise.
    """

    def iter_run_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for chunk in (
            chunk for batch in batches for chunk in _iter_input_slices(batch, min_bytes)
        ):
            buffer.append(
                _build_run_batch(chunk, min_bytes, anchor_bytes, with_content)
            )
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes > _OUTPUT_BATCH_BYTES:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    schema = f"{_RUN_SCHEMA}, content binary" if with_content else _RUN_SCHEMA
    return segments.select("doc_id", "start", "content").mapInArrow(
        iter_run_batches, schema
    )


def _iter_input_slices(
    segments: pa.RecordBatch, min_bytes: int
) -> Iterator[pa.RecordBatch]:
    is_long = np.asarray(pc.binary_length(segments["content"])) > _SECTION_BYTES
    short_segments = segments.filter(~is_long) if is_long.any() else segments
    yield from (
        short_segments[rows] for rows in slices(short_segments["content"], _SLICE_BYTES)
    )
    for segment in segments.filter(is_long).to_pylist():
        for offset in range(0, len(segment["content"]), _SECTION_BYTES):
            content = segment["content"][
                offset : offset + _SECTION_BYTES + min_bytes - 1
            ]
            section = segment | {"start": segment["start"] + offset, "content": content}
            yield pa.RecordBatch.from_pylist([section], segments.schema)


def _build_run_batch(
    segments: pa.RecordBatch, min_bytes: int, anchor_bytes: int, with_content: bool
) -> pa.RecordBatch:
    data, offsets = concat_utf8_bytes(segments["content"])
    hashes = _hash_substrings(data, anchor_bytes, spare=min_bytes)
    anchors = _sliding_minima(hashes, min_bytes - anchor_bytes + 1)[: len(data)]
    is_run_start = np.ones(len(data), bool)
    np.not_equal(anchors[1:], anchors[:-1], out=is_run_start[1:])
    is_run_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    split_counts = -(-np.diff(starts, append=len(data)) // _MAX_RUN_LENGTH)
    starts = (
        np.repeat(starts, split_counts)
        + positions_within_groups(split_counts) * _MAX_RUN_LENGTH
    )
    rows = np.searchsorted(offsets, starts, side="right") - 1
    ends = np.minimum(np.append(starts[1:], len(data)), offsets[rows + 1] - min_bytes)
    starts, ends, rows = (values[starts < ends] for values in (starts, ends, rows))
    shift = np.asarray(segments["start"])[rows] - offsets[rows]
    columns = {
        "doc_id": np.asarray(segments["doc_id"])[rows],
        "start": (starts + shift).astype(np.int32),
        "end": (ends + shift).astype(np.int32),
        "anchor": anchors[starts].view(np.int64),
        "occurrences": 1
        + _is_repeated_anchor(hashes, anchors[starts]).astype(np.int32),
    }
    if with_content:
        raw_bytes = data.tobytes()
        stops = (ends + min_bytes - 1).tolist()
        contents = [
            raw_bytes[start:stop] for start, stop in zip(starts.tolist(), stops)
        ]
        columns["content"] = pa.array(contents, pa.binary())
    return pa.record_batch(columns)


def _hash_substrings(data: np.ndarray, size: int, spare: int) -> np.ndarray:
    """Hash the ``size``-byte substring at each position by repeatedly doubling the hashed length."""
    hashes = sliding_uint64_view(data, spare) * GOLDEN_GAMMA
    hashed_bytes = 8
    while hashed_bytes < size:
        step = min(hashed_bytes, size - hashed_bytes)
        hashes = ((hashes ^ hashes >> 29)[:-step] + hashes[step:]) * GOLDEN_GAMMA
        hashed_bytes += step
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _is_repeated_anchor(hashes: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Return a mask of the anchors that occur more than once in ``hashes``."""
    sorted_hashes = np.sort(hashes[hashes <= anchors.max(initial=0)])
    return (
        np.searchsorted(sorted_hashes, anchors, "right")
        - np.searchsorted(sorted_hashes, anchors)
        > 1
    )
