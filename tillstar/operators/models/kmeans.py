"""Euclidean k-means.

MLlib's estimator fits one k per run from one initialization, depends on partitioning and does not
accept initial centroids. Here all values of k share each pass over the samples, so an elbow curve
costs as many scans as a single fit, and the result depends only on the samples and the seed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.core.arrays import as_matrix, nearest_center, squared_distances
from tillstar.functions.randomness import DEFAULT_SEED, uniform
from tillstar.operators.features.samples import Samples
from tillstar.operators.models.centers import Clustering, measure_clusters

MAX_ITERATIONS = 300
# A fit has converged once no centroid would move further than this.
DEFAULT_TOLERANCE = 1e-3
_CANDIDATES_PER_DRAW = 256
# If inertia drops by more than this factor, the round sampled outliers that may mask other points.
_STEEP_DROP = 10
_RESTARTS = 10


def fit_kmeans(
    samples: Samples,
    ks: Sequence[int],
    seed: int = DEFAULT_SEED,
    tolerance: float = DEFAULT_TOLERANCE,
) -> dict[int, Clustering]:
    """Fit one clustering per k, with clusters numbered in lexicographic order of their centroids.

    Initialization follows k-means|| (Bahmani et al., 2012): a few hundred candidates are sampled
    and weighted by cluster size, and the best of several clusterings of them initializes Lloyd's
    algorithm. There are fewer than k clusters only if there are fewer than k distinct points.
    """
    if min(ks) < 1:
        raise ValueError(f"Every k has to be at least 1, not {list(ks)}")
    with _cached_points(samples, seed) as points_df:
        candidates = _build_candidate_clustering(points_df, samples.features, max(ks))
        active_centers = {
            k: _select_initial_centers(candidates, k, np.random.default_rng([seed, k]))
            for k in ks
        }
        fitted: dict[int, Clustering] = {}
        for _ in range(MAX_ITERATIONS):
            results = measure_clusters(
                points_df, samples.features, list(active_centers.values())
            )
            fitted.update(zip(active_centers, results, strict=True))
            active_centers = {
                k: _next_centers(fitted[k], candidates.centers)
                for k in active_centers
                if not _has_converged(fitted[k], tolerance)
            }
            if not active_centers:
                break
    return {k: fitted[k].renumbered(np.lexsort(fitted[k].centers.T[::-1])) for k in ks}


def refine_until_stable(
    samples: Samples, centers: np.ndarray, max_iterations: int = MAX_ITERATIONS
) -> Clustering:
    """Run Lloyd's algorithm from the given centroids until no sample changes cluster.

    Cluster indices are preserved, and the centroid of an empty cluster is left unchanged.
    """
    with _cached_points(samples, DEFAULT_SEED) as points_df:
        prev_centers = None
        for _ in range(max_iterations):
            [stats] = measure_clusters(
                points_df, samples.features, [centers], prev_centers
            )
            if prev_centers is not None and not stats.moved:
                break
            prev_centers, centers = centers, stats.means
    # Moving a centroid to its cluster mean reduces inertia by cluster size times squared distance.
    inertias = stats.inertias - stats.sizes * squared_distances(
        stats.centers, stats.means
    )
    return Clustering(
        stats.features, stats.means, stats.sizes, stats.means, np.maximum(inertias, 0)
    )


@contextmanager
def _cached_points(samples: Samples, seed: int) -> Iterator[DataFrame]:
    points_df = samples.rows.select(
        samples.vector(), uniform("candidates", samples.id, seed=seed).alias("lot")
    )
    try:
        yield points_df.persist()
    finally:
        points_df.unpersist()


def _has_converged(clustering: Clustering, tolerance: float) -> bool:
    squared_shifts = squared_distances(clustering.centers, clustering.means)
    return bool(clustering.sizes.all() and np.all(squared_shifts <= tolerance**2))


def _next_centers(clustering: Clustering, candidates: np.ndarray) -> np.ndarray:
    """Return the cluster means, reinitializing each empty cluster at the farthest candidate."""
    centers = clustering.means.copy()
    for empty_index in np.flatnonzero(clustering.sizes == 0):
        centers[empty_index] = candidates[
            nearest_center(candidates, centers)[1].argmax()
        ]
    return centers


def _build_candidate_clustering(
    points_df: DataFrame, features: tuple[str, ...], max_k: int
) -> Clustering:
    """Cluster the points around distinct candidates, sampled uniformly and then by distance."""
    sample_size = max(_CANDIDATES_PER_DRAW, 4 * max_k)

    def add_candidates(
        existing_centers: np.ndarray, sampled_df: DataFrame
    ) -> Clustering:
        vectors = [row.vector for row in sampled_df.select("vector").collect()]
        candidates = np.unique(np.vstack([existing_centers, *vectors]), axis=0)
        return measure_clusters(points_df, features, [candidates])[0]

    uniform_sample_df = points_df.where(F.col("lot") * points_df.count() < sample_size)
    result = add_candidates(np.empty((0, len(features))), uniform_sample_df)
    while result.inertia > 0:
        prev = result
        reseeded_df = points_df.withColumn(
            "lot", uniform(f"after {len(prev.centers)}", "lot")
        )
        result = add_candidates(
            prev.centers, _sample_distant_points(reseeded_df, prev, sample_size)
        )
        if len(result.centers) >= max_k and result.inertia > prev.inertia / _STEEP_DROP:
            break
    return result


def _sample_distant_points(
    points_df: DataFrame, clustering: Clustering, count: int
) -> DataFrame:
    """Sample up to about ``count`` points, weighted by their contribution to the inertia."""
    centers = clustering.centers
    distance_threshold = clustering.inertia / count

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, distances = nearest_center(as_matrix(batch["vector"]), centers)
            yield batch.filter(batch["lot"].to_numpy() * distance_threshold < distances)

    return points_df.mapInArrow(sample_partition, points_df.schema)


def _select_initial_centers(
    candidates: Clustering, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the lowest-inertia centroids from several runs on the size-weighted candidates."""
    points = candidates.means
    weights = candidates.sizes
    if len(points) <= k:
        return points
    center_sets = [
        _cluster_candidates(points, weights, k, rng) for _ in range(_RESTARTS)
    ]
    return min(
        center_sets, key=lambda centers: weights @ nearest_center(points, centers)[1]
    )


def _cluster_candidates(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run weighted k-means with k-means++ initialization."""
    centers = rng.choice(points, 1, p=weights / weights.sum())
    while len(centers) < k:
        cost = weights * nearest_center(points, centers)[1]
        centers = np.vstack([centers, rng.choice(points, p=cost / cost.sum())])
    for _ in range(MAX_ITERATIONS):
        weight_matrix = (
            nearest_center(points, centers)[0] == np.arange(k)[:, None]
        ) * weights
        sizes = weight_matrix.sum(axis=1, keepdims=True)
        means = np.divide(
            weight_matrix @ points, sizes, out=centers.copy(), where=sizes > 0
        )
        if np.array_equal(means, centers):
            break
        centers = means
    return centers
