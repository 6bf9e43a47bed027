"""Assign samples to their nearest centroid and compute cluster statistics."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.core.arrays import as_matrix, nearest_center
from tillstar.core.frames import create_local_df
from tillstar.functions.columns import quoted

# Maximum number of partial sums to reduce on the driver; above this, Spark aggregates them first.
_MAX_COLLECTED_SUMS = 1_000_000
# Three metrics are summed per cluster: sample count, squared distance and reassignment count.
_MEASURES = 3


@dataclass(frozen=True)
class Clustering:
    """Centroids, with the count, mean and inertia of the samples assigned to each."""

    features: tuple[str, ...]
    centers: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    inertias: np.ndarray
    moved: int = 0

    @property
    def inertia(self) -> float:
        """The sum of squared distances from the samples to their centroids."""
        return float(self.inertias.sum())

    def renumbered(self, order: np.ndarray) -> Clustering:
        """Reorder the clusters by ``order``, a permutation of their current indices."""
        arrays = (self.centers, self.sizes, self.means, self.inertias)
        return Clustering(self.features, *(array[order] for array in arrays))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's nearest ``cluster`` and the ``squared_distance`` to its centroid."""
        return assign_to_centers(df, self.features, self.centers)

    def center_coordinate(self, feature: str) -> Column:
        """Return the ``feature`` coordinate of the centroid of each row's ``cluster``."""
        coordinates = self.centers[:, self.features.index(feature)].tolist()
        return F.lit(coordinates).cast("array<double>")[F.col("cluster")]

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the clusters as (cluster, size, one column per feature, inertia)."""
        stats = zip(
            self.sizes.tolist(),
            self.centers.tolist(),
            self.inertias.tolist(),
            strict=True,
        )
        rows = [
            (i, size, *center, inertia)
            for i, (size, center, inertia) in enumerate(stats)
        ]
        feature_types = dict.fromkeys(self.features, "double")
        schema = {
            "cluster": "int",
            "size": "bigint",
            **feature_types,
            "inertia": "double",
        }
        return create_local_df(spark, rows, schema)


def assign_to_centers(
    df: DataFrame, features: Sequence[str], centers: np.ndarray
) -> DataFrame:
    """Add the nearest ``cluster`` and its ``squared_distance``, breaking ties by lowest index."""
    dist_exprs = [
        " + ".join(
            f"power({quoted(name)} - ({value!r}D), 2)"
            for name, value in zip(features, center, strict=True)
        )
        for center in centers.tolist()
    ]
    dist_df = df.selectExpr(
        "*", f"CAST(array({', '.join(dist_exprs)}) AS array<double>) AS _to"
    )
    return dist_df.selectExpr(
        "* EXCEPT (_to)",
        "int(array_position(_to, array_min(_to)) - 1) AS cluster",
        "array_min(_to) AS squared_distance",
    )


def measure_clusters(
    points_df: DataFrame,
    features: tuple[str, ...],
    center_sets: Sequence[np.ndarray],
    prev_centers: np.ndarray | None = None,
) -> list[Clustering]:
    """Compute cluster statistics for each set of centroids in one pass over ``vector``.

    If ``prev_centers`` is given, ``moved`` counts the samples whose assignment has changed.
    """
    sums = _sum_by_cluster(points_df, center_sets, prev_centers)
    end_offsets = np.cumsum([len(centers) for centers in center_sets])
    clusterings = []
    for centers, cluster_sums in zip(
        center_sets, np.split(sums, end_offsets[:-1]), strict=True
    ):
        (sizes, inertias, moved), totals = (
            cluster_sums[:, :_MEASURES].T,
            cluster_sums[:, _MEASURES:],
        )
        means = np.divide(
            totals, sizes[:, None], out=centers.copy(), where=sizes[:, None] > 0
        )
        clusterings.append(
            Clustering(
                features,
                centers,
                sizes.astype(np.int64),
                means,
                inertias,
                int(moved.sum()),
            )
        )
    return clusterings


def _sum_by_cluster(
    points_df: DataFrame,
    center_sets: Sequence[np.ndarray],
    prev_centers: np.ndarray | None,
) -> np.ndarray:
    """Return one row per cluster with its metric sums followed by its feature sums."""
    shape = (sum(map(len, center_sets)), _MEASURES + center_sets[0].shape[1])
    if not shape[0]:
        return np.zeros(shape)

    def sum_batch(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
        labels, distances = nearest_center(vectors, centers)
        prev_labels = (
            labels if prev_centers is None else nearest_center(vectors, prev_centers)[0]
        )
        columns = [np.ones(len(vectors)), distances, labels != prev_labels, *vectors.T]
        return np.column_stack(
            [np.bincount(labels, values, len(centers)) for values in columns]
        )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            vectors = as_matrix(batch["vector"])
            total += np.vstack([sum_batch(vectors, centers) for centers in center_sets])
        yield pa.record_batch({"slot": np.arange(total.size), "value": total.ravel()})

    sums_df = points_df.select("vector").mapInArrow(
        sum_partition, "slot bigint, value double"
    )
    if points_df.rdd.getNumPartitions() * math.prod(shape) > _MAX_COLLECTED_SUMS:
        sums_df = sums_df.groupBy("slot").agg(F.sum("value").alias("value"))
    sums = sums_df.toArrow()
    return np.bincount(sums["slot"], sums["value"], math.prod(shape)).reshape(shape)
