"""NumPy helpers for processing Arrow batches on executors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Entries per distance matrix chunk, sized to fit in a core's CPU cache.
_CHUNK_ENTRIES = 1 << 16
# Error bound for distances computed by matrix multiplication, relative to the squared norms.
_MATMUL_TOLERANCE = 1e-9


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum squared differences along the last axis, in feature order so ties are deterministic."""
    total = 0.0
    for feature in range(left.shape[-1]):
        total = total + np.square(left[..., feature] - right[..., feature])
    return total


def approx_squared_distances(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield distance matrix chunks as (left row offset, squared distances, per-row error bound).

    Matrix multiplication is much faster than subtracting vectors but loses precision, so callers
    recompute entries that fall within the error bound of a decision threshold.
    """
    origin = right.mean(axis=0)
    left, right = left - origin, right - origin
    left_norms = np.square(left).sum(axis=1)
    right_norms = np.square(right).sum(axis=1)
    lhs = np.column_stack([-2 * left, left_norms, np.ones(len(left))])
    rhs = np.vstack([right.T, np.ones(len(right)), right_norms])
    error_bounds = _MATMUL_TOLERANCE * (left_norms + right_norms.max())
    step = max(_CHUNK_ENTRIES // len(right), 1)
    for start in range(0, len(left), step):
        yield start, lhs[start : start + step] @ rhs, error_bounds[
            start : start + step, None
        ]


def nearest_center(
    vectors: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest centre index (lowest on ties) and its squared distance."""
    nearest = np.empty(len(vectors), dtype=np.intp)
    for start, sq_dists, error_bounds in approx_squared_distances(vectors, centers):
        best = sq_dists.argmin(axis=1)
        is_candidate = (
            sq_dists
            <= np.take_along_axis(sq_dists, best[:, None], axis=1) + error_bounds
        )
        if np.count_nonzero(is_candidate) > len(best):
            near_ties = np.flatnonzero(is_candidate.sum(axis=1) > 1)
            best[near_ties] = squared_distances(
                vectors[start + near_ties, None], centers
            ).argmin(axis=1)
        nearest[start : start + len(best)] = best
    return nearest, squared_distances(vectors, centers[nearest])


def top_k_per_group(
    groups: np.ndarray, sort_keys: list[np.ndarray], k: int
) -> np.ndarray:
    """Return the indexes of the first ``k`` entries per group, ordered by ``sort_keys``."""
    sorted_indexes = np.lexsort([*reversed(sort_keys), groups])
    sorted_groups = groups[sorted_indexes]
    rank_in_group = np.arange(len(sorted_indexes)) - np.searchsorted(
        sorted_groups, sorted_groups
    )
    return sorted_indexes[rank_in_group < k]
