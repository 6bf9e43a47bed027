"""Order MinHash (Marçais et al., 2019): locality-sensitive hashing for edit distance.

Standard MinHash treats a text as a set of shingles, so it ignores their order and repetition.
Here each shingle is labelled with its occurrence number, and a sketch lists the k smallest
shingles under a random permutation in their original text order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from tillstar.llm.support.hashing import ngram_hashes, mix64
from tillstar.llm.support.ragged import offsets_from_sizes, parent_indices, ranges

# Only the smallest hashes of a text are sorted: about this many candidates per selected shingle.
_CANDIDATE_FACTOR = 4
_UINT64_MAX = np.uint64((1 << 64) - 1)


def hash_shingles(
    symbols: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle hashes and per-text offsets, padding short texts to one full shingle."""
    lengths = np.diff(offsets)
    padded_offsets = offsets_from_sizes(np.maximum(lengths, shingle_size))
    padded = np.zeros(padded_offsets[-1], dtype=np.uint64)
    padded[ranges(padded_offsets[:-1], lengths)] = symbols
    shingle_counts = np.diff(padded_offsets) - shingle_size + 1
    return ngram_hashes(padded, shingle_size)[
        ranges(padded_offsets[:-1], shingle_counts)
    ], offsets_from_sizes(shingle_counts)


def label_occurrences(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rehash repeated shingles with their occurrence number to make them unique within a text."""
    keys = pd.Series(shingles ^ mix64(parent_indices(offsets)))
    duplicates = keys[keys.duplicated()]
    occurrences = duplicates.groupby(duplicates, sort=False).cumcount().to_numpy() + 1
    labelled = shingles.copy()
    labelled[duplicates.index] = mix64(shingles[duplicates.index] ^ mix64(occurrences))
    return labelled


def compute_sketches(
    labelled: np.ndarray, offsets: np.ndarray, tables: int, picks: int
) -> np.ndarray:
    """Hash the ``picks`` smallest shingles in text order, returning a (texts, tables) matrix."""
    text_indices = parent_indices(offsets)
    counts = np.diff(offsets)
    sketch_sizes = np.minimum(counts, picks)
    sketch_positions = ranges(np.zeros_like(sketch_sizes), sketch_sizes)
    divisors = np.maximum(counts // (_CANDIDATE_FACTOR * picks), 1).astype(np.uint64)
    cutoffs = np.repeat(_UINT64_MAX // divisors, counts)
    sketches = np.empty((len(counts), tables), dtype=np.uint64)
    for table, multiplier in enumerate(mix64(np.arange(tables)) | np.uint64(1)):
        permuted = labelled * multiplier
        is_candidate = permuted <= cutoffs
        needs_full_sort = (
            np.add.reduceat(is_candidate, offsets[:-1], dtype=np.int32) < sketch_sizes
        )
        is_candidate[ranges(offsets[:-1][needs_full_sort], counts[needs_full_sort])] = (
            True
        )
        candidates = np.flatnonzero(is_candidate)
        ranked = candidates[
            np.lexsort((permuted[candidates], text_indices[candidates]))
        ]
        selected = np.sort(
            ranked[ranges(np.searchsorted(candidates, offsets[:-1]), sketch_sizes)]
        )
        positional_hashes = mix64(
            permuted[selected] + sketch_positions.astype(np.uint64)
        )
        sketches[:, table] = np.add.reduceat(
            positional_hashes, offsets_from_sizes(sketch_sizes)[:-1]
        )
    return sketches
