"""Vectorised 64-bit hashing of integers and n-grams."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with SplitMix64; distinct inputs never collide."""
    mixed = values.astype(np.uint64) + _INCREMENT
    mixed ^= mixed >> np.uint64(30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> np.uint64(31)
    return mixed


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the hash of every full sliding window ``hashes[i:i + size]``."""
    num_ngrams = max(len(hashes) - size + 1, 0)
    window_hashes = np.zeros(num_ngrams, dtype=np.uint64)
    for offset in range(size):
        window_hashes *= _FIRST_MULTIPLIER
        window_hashes += hashes[offset : offset + num_ngrams]
    return mix64(window_hashes)


def assign_buckets(hashes: np.ndarray, num_buckets: int | np.ndarray) -> np.ndarray:
    """Return the zero-based bucket index of each hash."""
    return (hashes >> np.uint64(1)).astype(np.int64) % num_buckets
