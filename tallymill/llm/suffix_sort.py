"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007), within a single task.

Only a sample of the suffixes is fully ranked. The rest are sorted one bucket at a time, by at most
their first ``COVER_PERIOD`` bytes. For any two suffixes that still tie, a shift of less than
``COVER_PERIOD`` maps both to sampled suffixes, whose ranks break the tie. Memory usage is bounded
by the sample plus one bucket, and long repeats cost no more than short ones.
"""

from collections.abc import Iterator

import numpy as np

from tallymill.llm.hashing import sliding_uint64_view

COVER_PERIOD = 64
# A minimum difference cover modulo 64: every residue is the difference of two of these values.
DIFFERENCE_COVER = np.array([0, 1, 2, 5, 14, 16, 34, 42, 59])

_RESIDUES = np.arange(COVER_PERIOD)
_SHIFT_IN_COVER = np.isin(
    (_RESIDUES[:, None] + _RESIDUES) % COVER_PERIOD, DIFFERENCE_COVER
)
_COMMON_SHIFT = (_SHIFT_IN_COVER[:, None] & _SHIFT_IN_COVER).argmax(axis=2)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, _RESIDUES)


def iter_sorted_buckets(
    data: np.ndarray, suffixes: np.ndarray, bucket_size: int = 2**16
) -> Iterator[np.ndarray]:
    """Yield the given suffixes of ``data`` in lexicographic order, one bucket at a time.

    Suffixes with the same first eight bytes are always in the same bucket.
    """
    uint64_view = sliding_uint64_view(data, spare=4 * COVER_PERIOD)
    ranks = _rank_sample_suffixes(uint64_view, len(data))
    prefix_keys = uint64_view[suffixes].byteswap()
    splitters = np.sort(prefix_keys[::16])[:: max(1, bucket_size // 16)][1:]
    bucket_ids = np.searchsorted(splitters, prefix_keys, side="right").astype(np.int32)
    for bucket in range(len(splitters) + 1):
        order = suffixes[bucket_ids == bucket]
        _break_ties(order, _sort_by_period(uint64_view, order), ranks)
        yield order


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return (
        positions // COVER_PERIOD * len(DIFFERENCE_COVER)
        + _COVER_INDEX[positions & (COVER_PERIOD - 1)]
    )


def _rank_sample_suffixes(uint64_view: np.ndarray, size: int) -> np.ndarray:
    """Rank the suffixes at the difference cover positions by prefix doubling until no ties remain."""
    order = (
        np.arange(0, size + COVER_PERIOD, COVER_PERIOD)[:, None] + DIFFERENCE_COVER
    ).ravel()
    is_group_start = _sort_by_period(uint64_view, order)
    order, ranks, step = (
        _sample_index(order),
        np.empty(len(order), np.int64),
        len(DIFFERENCE_COVER),
    )
    while True:
        ranks[order] = np.cumsum(is_group_start[:-1])
        tied_indices = _find_tied_indices(is_group_start)
        if not len(tied_indices):
            return ranks
        next_samples = order[tied_indices] + step
        # If both suffixes are exhausted, the shorter one sorts first.
        keys = np.where(
            next_samples < len(ranks),
            ranks.take(next_samples, mode="clip"),
            -next_samples,
        )
        _split_ties(order, is_group_start, tied_indices, keys)
        step *= 2


def _sort_by_period(uint64_view: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Sort ``order`` in place by the first ``COVER_PERIOD`` bytes of each suffix.

    Returns a mask marking the start of each tie group, followed by an end sentinel.
    """
    is_group_start = np.zeros(len(order) + 1, bool)
    is_group_start[[0, -1]] = True
    for depth in range(0, COVER_PERIOD, 8):
        tied_indices = _find_tied_indices(is_group_start)
        _split_ties(
            order,
            is_group_start,
            tied_indices,
            uint64_view[order[tied_indices] + depth].byteswap(),
        )
    return is_group_start


def _find_tied_indices(is_group_start: np.ndarray) -> np.ndarray:
    return np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))


def _split_ties(
    order: np.ndarray,
    is_group_start: np.ndarray,
    tied_indices: np.ndarray,
    keys: np.ndarray,
) -> None:
    """Sort and split each tie group by key in place, skipping groups whose keys are all equal."""
    group_ids = np.cumsum(is_group_start[tied_indices])
    needs_split = np.zeros(len(tied_indices) + 1, bool)
    needs_split[
        group_ids[1:][(keys[1:] != keys[:-1]) & (group_ids[1:] == group_ids[:-1])]
    ] = True
    to_sort = np.flatnonzero(needs_split[group_ids])
    tied_indices = tied_indices[to_sort]
    group_ids = group_ids[to_sort]
    keys = keys[to_sort]
    key_order = np.argsort(keys)
    key_order = key_order[
        np.sort(group_ids[key_order] << 32 | np.arange(len(keys))) & 0xFFFFFFFF
    ]
    order[tied_indices], keys = order[tied_indices[key_order]], keys[key_order]
    is_group_start[tied_indices[1:]] |= keys[1:] != keys[:-1]


def _break_ties(
    order: np.ndarray, is_group_start: np.ndarray, ranks: np.ndarray
) -> None:
    """Sort all tie groups at once with a vectorized quicksort that compares sample ranks."""
    tied_indices = _find_tied_indices(is_group_start)
    permutation = np.random.default_rng(0).permutation(len(tied_indices))
    group_starts = np.maximum.accumulate(
        np.where(is_group_start[tied_indices], tied_indices, 0)
    )[permutation]
    suffixes = order[tied_indices[permutation]]
    pivot_by_group = np.empty_like(order)
    while len(suffixes):
        pivot_by_group[group_starts] = suffixes
        pivots = pivot_by_group[group_starts]
        shifts = _COMMON_SHIFT[
            suffixes & (COVER_PERIOD - 1), pivots & (COVER_PERIOD - 1)
        ]
        is_less = (
            ranks[_sample_index(suffixes + shifts)]
            < ranks[_sample_index(pivots + shifts)]
        )
        pivot_positions = (
            group_starts
            + np.bincount(group_starts[is_less], minlength=len(order))[group_starts]
        )
        order[pivot_positions] = pivots
        is_unsorted = suffixes != pivots
        group_starts = np.where(is_less, group_starts, pivot_positions + 1)[is_unsorted]
        suffixes = suffixes[is_unsorted]
