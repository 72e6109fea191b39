"""Per-document shingle prefixes under several global orderings, for prefix filtering.

Each ordering ranks shingles by corpus-wide frequency class, rarest first, and breaks ties with its
own seeded hash. Counting dominates the cost, so shingles are not shuffled as individual rows.
Instead, documents are hash-partitioned into blocks. Each block sends one packed array of distinct
shingles to each counting bucket, and receives one array of frequency classes back.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, pmod
from pyspark.sql.pandas.types import from_arrow_schema

from tallymill.llm.corpus import estimate_num_partitions, group_by_partition_id
from tallymill.llm.hashing import (
    GOLDEN_GAMMA,
    concat_utf8_bytes,
    mix64,
    slices,
    hash_spans,
    is_group_start,
    find_word_spans,
)

# A task's memory usage is about 15 times the text size of its block.
BLOCK_BYTES = 8 * 1024 * 1024
SIGNATURE_WORDS = 16

_ROUTING_FIELDS = [("block", pa.int32()), ("bucket", pa.int32())]
_COUNTS_SCHEMA = pa.schema(
    [*_ROUTING_FIELDS, ("shingles", pa.binary()), ("counts", pa.binary())]
)
_FREQUENCY_CLASSES_SCHEMA = pa.schema([*_ROUTING_FIELDS, ("classes", pa.binary())])
_PREFIXES_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_shingles", pa.int64()),
        ("n_unshared", pa.int64()),
        ("set_key", pa.binary()),
        ("prefix", pa.list_(pa.int64())),
        ("other_prefixes", pa.list_(pa.list_(pa.int32()))),
        ("signature", pa.list_(pa.int64())),
        ("text", pa.binary()),
    ]
)


def compute_prefixes(
    texts: DataFrame, width: int, percent: int, num_orderings: int, block_bytes: int
) -> DataFrame:
    """Compute the shingle counts and prefixes of each document.

    Every row has ``doc_id``, ``n_shingles`` and ``n_unshared`` (shingles in no other document).

    Under any one ordering, two sets that meet the similarity threshold share a shingle among the
    first n - ceil(n * percent / 100) + 1 of each. Unshared shingles sort first in every ordering
    and match nothing, so they are omitted. A document whose prefix has only unshared shingles
    cannot have a near duplicate. All other documents also get the rest of their ``prefix`` under
    the first ordering, the ``other_prefixes``, a digest of their shingle set as ``set_key``, their
    ``text``, and a bitmap ``signature`` in which each shared shingle toggles one bit.
    """
    total_bytes = texts.agg(F.sum(octet_length("text") + 64)).first()[0] or 0
    num_partitions = estimate_num_partitions(texts, total_bytes, block_bytes)

    def count_shingles(block: pa.Table) -> pa.Table:
        return _count_block_shingles(block, width, num_partitions)

    def build_block_prefixes(block: pa.Table, block_classes: pa.Table) -> pa.Table:
        shingle_sets = list(iter_shingle_sets(block["text"], width))
        documents = zip(
            block["doc_id"].to_pylist(),
            block["text"].cast(pa.binary()),
            shingle_sets,
            _lookup_frequency_classes(shingle_sets, block_classes, num_partitions),
        )
        rows = [
            _build_prefix_row(*document, percent, num_orderings)
            for document in documents
        ]
        return pa.Table.from_pylist(rows, _PREFIXES_SCHEMA)

    texts_with_block = texts.withColumn("block", pmod(F.hash("doc_id"), num_partitions))
    blocks = group_by_partition_id(texts_with_block, "block", num_partitions)
    counts = blocks.applyInArrow(count_shingles, from_arrow_schema(_COUNTS_SCHEMA))
    buckets = group_by_partition_id(counts, "bucket", num_partitions)
    classes = buckets.applyInArrow(
        _compute_frequency_classes, from_arrow_schema(_FREQUENCY_CLASSES_SCHEMA)
    )
    cogrouped = blocks.cogroup(group_by_partition_id(classes, "block", num_partitions))
    return cogrouped.applyInArrow(
        build_block_prefixes, from_arrow_schema(_PREFIXES_SCHEMA)
    )


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct shingles."""
    for rows in slices(texts):
        data, offsets = concat_utf8_bytes(pc.ascii_lower(texts[rows]))
        starts, lengths = find_word_spans(data)
        word_offsets = np.searchsorted(starts, offsets)
        # Zero-pad each text so that one with fewer than `width` words yields a single shingle.
        word_hashes = np.insert(
            hash_spans(data, starts, lengths), np.repeat(word_offsets[1:], width), 0
        )
        hashes = word_hashes[:-width]
        for shift in range(1, width):
            hashes = hashes * GOLDEN_GAMMA + word_hashes[shift : shift - width]
        hashes = mix64(hashes)
        for row, (start, num_words) in enumerate(
            zip(word_offsets.tolist(), np.diff(word_offsets).tolist())
        ):
            start += row * width
            shingles = np.sort(
                hashes[start : start + max(num_words - width + 1, min(num_words, 1))]
            )
            duplicate_indices = np.flatnonzero(shingles[1:] == shingles[:-1])
            yield (
                np.delete(shingles, duplicate_indices)
                if len(duplicate_indices)
                else shingles
            )


def _compute_count_keys(shingle_sets: list[np.ndarray], num_buckets: int) -> np.ndarray:
    """Return a key per shingle: its bucket in the high 32 bits and its hash in the low 32 bits.

    Shingles with colliding keys are counted together. This inflates their frequency equally for
    every document, so the orderings remain global and no similar pair is missed.
    """
    hashes = np.concatenate(shingle_sets)
    return ((hashes >> 32) * np.uint64(num_buckets)) >> 32 << 32 | hashes & 0xFFFFFFFF


def _count_block_shingles(block: pa.Table, width: int, num_buckets: int) -> pa.Table:
    keys = np.sort(
        _compute_count_keys(list(iter_shingle_sets(block["text"], width)), num_buckets)
    )
    group_starts = np.flatnonzero(is_group_start(keys))
    # Counts are only used to order shingles, so one byte is precise enough.
    counts = np.diff(group_starts, append=len(keys)).clip(max=255).astype(np.uint8)
    keys = keys[group_starts]
    bucket_starts = np.flatnonzero(is_group_start(keys >> 32))
    routing_columns = [
        np.full(len(bucket_starts), block["block"][0].as_py()),
        (keys[bucket_starts] >> 32).astype(np.int64),
    ]
    packed_columns = [
        _pack_binary(keys.astype(np.uint32), bucket_starts),
        _pack_binary(counts, bucket_starts),
    ]
    return pa.table([*routing_columns, *packed_columns], schema=_COUNTS_SCHEMA)


def _compute_frequency_classes(bucket: pa.Table) -> pa.Table:
    """Return floor(log2(document frequency)) for each shingle, packed into one row per block."""
    shingles = _unpack_binary(bucket["shingles"], np.uint32)
    counts = _unpack_binary(bucket["counts"])
    indexed_shingles = np.sort(
        shingles.astype(np.uint64) << 32 | np.arange(len(shingles), dtype=np.uint64)
    )
    order = indexed_shingles.astype(np.uint32)
    group_starts = np.flatnonzero(is_group_start(indexed_shingles >> 32))
    totals = np.add.reduceat(counts[order], group_starts, dtype=np.int64)
    classes = np.empty(len(order), np.uint8)
    classes[order] = np.repeat(
        np.log2(totals).astype(np.uint8), np.diff(group_starts, append=len(order))
    )
    sizes = np.asarray(pc.binary_length(bucket["counts"]))
    packed = _pack_binary(classes, np.cumsum(sizes) - sizes)
    return pa.table(
        [bucket["block"], bucket["bucket"], packed], schema=_FREQUENCY_CLASSES_SCHEMA
    )


def _lookup_frequency_classes(
    shingle_sets: list[np.ndarray], block_classes: pa.Table, num_buckets: int
) -> list[np.ndarray]:
    keys = _compute_count_keys(shingle_sets, num_buckets)
    order = np.argsort(keys)
    distinct_key_classes = _unpack_binary(block_classes.sort_by("bucket")["classes"])
    classes = np.empty(len(keys), np.uint8)
    classes[order] = distinct_key_classes[np.cumsum(is_group_start(keys[order])) - 1]
    return np.split(
        classes, np.cumsum([len(shingles) for shingles in shingle_sets])[:-1]
    )


def _build_prefix_row(
    doc_id: int,
    text: pa.Scalar,
    shingles: np.ndarray,
    classes: np.ndarray,
    percent: int,
    num_orderings: int,
) -> dict:
    num_shingles = len(shingles)
    num_unshared = len(shingles) - np.count_nonzero(classes)
    row = {"doc_id": doc_id, "n_shingles": num_shingles, "n_unshared": num_unshared}
    prefix_length = num_shingles * (100 - percent) // 100 + 1 - num_unshared
    if prefix_length <= 0 or not num_shingles:
        return row
    shared_shingles = shingles[classes > 0]
    classes = classes[classes > 0]
    prefixes, ranks = [], shared_shingles
    for _ in range(num_orderings):
        ranks = mix64(ranks + GOLDEN_GAMMA)
        prefixes.append(shared_shingles[np.lexsort((ranks, classes))[:prefix_length]])
    num_bits = 64 * SIGNATURE_WORDS
    flip_counts = np.bincount(
        (shared_shingles % num_bits).astype(np.int64), minlength=num_bits
    )
    return row | {
        "set_key": hashlib.sha256(shingles).digest(),
        "prefix": prefixes[0].astype(np.int64),
        "other_prefixes": [prefix.astype(np.int32) for prefix in prefixes[1:]],
        "signature": np.packbits(flip_counts & 1).view(np.int64),
        "text": text.as_py(),
    }


def _pack_binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split ``values`` at ``starts`` and pack each slice into one binary element."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _unpack_binary(column: pa.ChunkedArray, dtype: type = np.uint8) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)
