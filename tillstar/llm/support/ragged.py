"""NumPy helpers for ragged arrays: variable-length sequences stored in one flat array.

Sequence ``i`` occupies ``offsets[i]:offsets[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def offsets_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Convert sequence sizes to offsets (a cumulative sum with a leading zero)."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each (start, size) pair."""
    offsets = offsets_from_sizes(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any ``[start, end)`` range."""
    is_nonempty = starts < ends
    deltas = np.bincount(starts[is_nonempty], minlength=size + 1)
    deltas -= np.bincount(ends[is_nonempty], minlength=size + 1)
    return np.cumsum(deltas[:size]) > 0


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal keys."""
    is_start = np.zeros(len(keys[0]), dtype=bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of equal keys."""
    return np.append(np.flatnonzero(run_start_mask(*keys)), len(keys[0]))


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate (left, right) pairs. Values must be integers in ``[0, 2**31)``."""
    keys = np.sort(((left.astype(np.int64) << 32) | right).ravel())
    keys = keys[run_start_mask(keys)]
    return keys >> 32, keys & 0xFFFFFFFF


def slices_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices of up to ``max_weight``; an oversized element gets its own slice."""
    offsets, start = offsets_from_sizes(weights), 0
    while start < len(weights):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric Arrow list array, treating null lists as empty."""
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), offsets_from_sizes(sizes)
