"""Mean silhouette scores within a guaranteed tolerance, in time linear in the number of samples.

Each cluster is summarised on a grid whose cells grow with distance from the centroid. Each cell
stores the count, mean and variance of its members. Their mean distance from a point is bounded
below by the distance to their mean and above by their root mean squared distance. Scoring every
sample against all cells gives lower and upper bounds on its silhouette, and the grid is refined
until the bounds on the mean score meet the tolerance.

A grid cannot summarise high-dimensional data compactly. If meeting the tolerance would require
more cells than fit in a task, the computation falls back to the exact score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.core.arrays import as_matrix, approx_squared_distances
from tillstar.core.frames import collect_at_most, create_local_df
from tillstar.functions.columns import column
from tillstar.operators.features.samples import MAX_CLASSES, Samples
from tillstar.operators.models.silhouette import silhouettes

DEFAULT_TOLERANCE = 0.01
# Initial cell diagonal, relative to its distance from the centroid or the cluster's mean radius.
_FIRST_DIAGONAL = 0.8
_REFINEMENT = 0.6
_MAX_CELL_VALUES = 1 << 21


@dataclass(frozen=True)
class _ClusterCells:
    """Summary statistics for the grid cells of one cluster."""

    counts: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def distance_sums(self, vectors: np.ndarray) -> np.ndarray:
        """Return lower and upper bounds on each vector's total distance to all cluster members."""
        sums = np.empty((2, len(vectors)))
        for start, sq_dists, _ in approx_squared_distances(vectors, self.means):
            rows = slice(start, start + len(sq_dists))
            sq_dists = sq_dists.clip(min=0)
            sums[0, rows] = np.sqrt(sq_dists) @ self.counts
            sums[1, rows] = np.sqrt(sq_dists + self.variances) @ self.counts
        return sums


def mean_silhouettes(
    samples: Samples, clusterings: Sequence[str], tolerance: float = DEFAULT_TOLERANCE
) -> list[float | None]:
    """Return the mean silhouette per cluster id column, or None if it has fewer than two clusters.

    The samples are scanned at least four times, so they should be materialized.
    """
    if tolerance <= 0:
        raise ValueError(f"The tolerance has to be positive, not {tolerance}")
    width = len(samples.features)
    assignments = F.array(*map(column, clusterings)).cast("array<int>").alias("own")
    points = samples.rows.select(samples.vector(), assignments)
    summarize = _make_grid_summarizer(points, width)
    diagonal = _FIRST_DIAGONAL
    while (cells := _collect_cells_by_cluster(summarize(diagonal), width)) is not None:
        bounds = _compute_mean_score_bounds(points, cells)
        if all(upper - lower <= 2 * tolerance for lower, _, upper in bounds.values()):
            scores = {
                clustering_idx: min(max(estimate, upper - tolerance), lower + tolerance)
                for clustering_idx, (lower, estimate, upper) in bounds.items()
            }
            break
        diagonal *= _REFINEMENT
    else:
        exact_df = silhouettes(samples, clusterings)
        scores = dict(exact_df.select("grouping", "overall_silhouette").collect())
    return [scores.get(clustering_idx) for clustering_idx in range(len(clusterings))]


def _make_grid_summarizer(
    points: DataFrame, width: int
) -> Callable[[float], DataFrame]:
    """Compute cluster statistics and return a function that aggregates cells of a given size."""
    cluster_key = ["clustering", "cluster"]
    features = [F.col("vector")[axis] for axis in range(width)]

    def add_cluster_stats(df: DataFrame, **aggregates) -> DataFrame:
        stats_df = df.groupBy(*cluster_key).agg(
            *[expr.alias(name) for name, expr in aggregates.items()]
        )
        stats_rows = collect_at_most(stats_df, MAX_CLASSES, "clusters")
        lookup_df = create_local_df(df.sparkSession, stats_rows, dict(stats_df.dtypes))
        return df.join(F.broadcast(lookup_df), cluster_key)

    members_df = points.select("vector", F.posexplode("own").alias(*cluster_key))
    with_center_df = add_cluster_stats(
        members_df, center=F.array(*map(F.avg, features))
    )
    offsets = [feature - F.col("center")[axis] for axis, feature in enumerate(features)]
    with_radius_df = with_center_df.withColumn(
        "radius", F.sqrt(sum(offset * offset for offset in offsets))
    )
    with_mean_radius_df = add_cluster_stats(
        with_radius_df, unit=F.greatest(F.avg("radius"), F.lit(1e-300))
    )
    grid_level = F.floor(
        F.log2(F.greatest(F.col("radius") / F.col("unit"), F.lit(1.0)))
    )
    with_scale_df = with_mean_radius_df.withColumn(
        "reach", F.col("unit") * F.pow(2.0, grid_level)
    )

    def summarize(diagonal: float) -> DataFrame:
        cell_size = F.col("reach") * (diagonal / width**0.5)
        cell_key = F.xxhash64(
            "reach", *[F.floor(offset / cell_size) for offset in offsets]
        )
        return with_scale_df.groupBy(*cluster_key, cell_key.alias("place")).agg(
            F.count("*").cast("double").alias("count"),
            F.array(*map(F.avg, features)).alias("mean"),
            sum(map(F.var_pop, features)).alias("variance"),
        )

    return summarize


def _collect_cells_by_cluster(
    cells_df: DataFrame, width: int
) -> dict[int, dict[int, _ClusterCells]] | None:
    """Collect cells for clusterings with multiple clusters; return None if over the cell limit."""
    max_cells = _MAX_CELL_VALUES // (width + 2)
    table = cells_df.limit(max_cells + 1).toArrow().sort_by("place")
    if len(table) > max_cells:
        return None
    cells: dict[int, dict[int, _ClusterCells]] = {}
    for (clustering_idx, cluster_id), group in table.to_pandas().groupby(
        ["clustering", "cluster"]
    ):
        summary = _ClusterCells(
            group["count"].to_numpy(),
            np.stack(group["mean"]),
            group["variance"].to_numpy(),
        )
        cells.setdefault(int(clustering_idx), {})[int(cluster_id)] = summary
    return {
        clustering_idx: clusters
        for clustering_idx, clusters in cells.items()
        if len(clusters) > 1
    }


def _compute_mean_score_bounds(
    points: DataFrame, cells: dict[int, dict[int, _ClusterCells]]
) -> dict[int, list[float]]:
    """Return the lower bound, estimate and upper bound of each clustering's mean silhouette."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = as_matrix(batch["vector"])
            assignments = as_matrix(batch["own"])
            for clustering_idx, clusters in cells.items():
                lower, estimate, upper = _compute_point_score_bounds(
                    vectors, assignments[:, clustering_idx], clusters
                ).sum(axis=1)
                batch_sums = {
                    "number": clustering_idx,
                    "n": len(batch),
                    "low": lower,
                    "guess": estimate,
                    "high": upper,
                }
                yield pa.RecordBatch.from_pylist([batch_sums])

    schema = "number bigint, n bigint, low double, guess double, high double"
    sums_df = points.mapInArrow(score_batches, schema)
    means = [F.sum(name) / F.sum("n") for name in ("low", "guess", "high")]
    return {
        clustering_idx: bounds
        for clustering_idx, *bounds in sums_df.groupBy("number").agg(*means).collect()
    }


def _compute_point_score_bounds(
    vectors: np.ndarray, assignments: np.ndarray, clusters: dict[int, _ClusterCells]
) -> np.ndarray:
    """Return a (3, n) array of each point's silhouette lower bound, estimate and upper bound."""
    is_member = np.array(list(clusters))[:, None] == assignments
    other_counts = (
        np.array([[cells.counts.sum()] for cells in clusters.values()]) - is_member
    )
    sums = np.stack(
        [cells.distance_sums(vectors) for cells in clusters.values()], axis=1
    )
    lower, upper = sums / np.maximum(other_counts, 1)
    # Only variance orthogonal to the point-to-cell direction (all but one axis) adds distance.
    estimate = upper - (upper - lower) / vectors.shape[1]

    intra_dist = np.where(is_member, [upper, estimate, lower], 0).sum(axis=1)
    inter_dist = np.where(is_member, np.inf, [lower, estimate, upper]).min(axis=1)
    scale = np.maximum(intra_dist, inter_dist) * other_counts.all(axis=0)
    return np.divide(
        inter_dist - intra_dist, scale, out=np.zeros_like(scale), where=scale > 0
    )
