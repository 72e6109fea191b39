"""Cutting and hashing many texts at once with NumPy, inside a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays take some tens of bytes for each byte of text, and should stay in the CPU cache.
SLICE_BYTES = 256 * 1024

# The step and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_IS_NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Ranges of rows with about ``max_bytes`` of text each. A text is never cut."""
    ends = np.cumsum(np.asarray(pc.binary_length(texts), np.int64) + 1)
    start = 0
    while start < len(ends):
        stop = int(np.searchsorted(ends, ends[start] + max_bytes))
        yield slice(start, stop)
        start = stop


def concat_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of the texts, each followed by a space, and the offsets between them."""
    values = texts.cast(pa.large_binary()).to_pylist()
    offsets = np.cumsum([0, *(len(value) + 1 for value in values)])
    return np.frombuffer(b" ".join([*values, b""]), np.uint8), offsets


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... afresh for each of consecutive groups of these sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def is_group_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in some column."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return differs


def sliding_uint64_view(data: np.ndarray, spare: int = 0) -> np.ndarray:
    """The eight bytes from each position on as one integer, with zeros past the end."""
    padded = np.concatenate([data, np.zeros(spare + 8, np.uint8)])
    return np.ndarray(len(data) + spare, "<u8", padded, strides=(1,))


def find_word_spans(
    data: np.ndarray, is_word_byte: np.ndarray = _IS_NOT_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of word bytes in ``joined_bytes``."""
    edges = np.flatnonzero(np.diff(is_word_byte.take(data), prepend=False))
    return edges[::2], edges[1::2] - edges[::2]


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of all bytes of each non-empty span."""
    eights = sliding_uint64_view(data)

    def piece(at: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        surplus_bits = (8 * np.maximum(8 - bytes_left, 0)).astype(np.uint64)
        return mix64(
            (eights[at] << surplus_bits) + bytes_left.astype(np.uint64) * GOLDEN_GAMMA
        )

    hashes = piece(starts, lengths)
    long = np.flatnonzero(lengths > 8)
    further = (lengths[long] - 1) // 8
    span = np.repeat(long, further)
    skipped = 8 * (positions_within_groups(further) + 1)
    pieces = piece(starts[span] + skipped, lengths[span] - skipped)
    hashes[long] += np.add.reduceat(pieces, np.cumsum(further) - further)
    return hashes
