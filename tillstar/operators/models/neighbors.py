"""k-nearest-neighbour search as a partitioned join, and majority-vote classification.

Both searches assign each training row to one cell of feature space and route each query only to
its candidate cells, which avoids a broadcast or cross join. They take DataFrames of
(id, label, vector) and return (id, label, neighbors), where ``neighbors`` is an array of
(squared_distance, id, label) sorted by ascending distance, with ties broken by id.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tillstar.core.arrays import as_matrix, approx_squared_distances
from tillstar.core.session import run_concurrently, get_total_cores
from tillstar.core.workspace import materialize
from tillstar.functions.randomness import DEFAULT_SEED, uniform
from tillstar.operators.models.space import TIE_DECIMALS, MedianSplitTree, SpatialIndex
from tillstar.operators.relational.blocks import MAX_CELLS, compare_in_blocks
from tillstar.operators.relational.numbering import top_rows_per_group

DEFAULT_NEIGHBORS = 5
# Allowed relative increase in the mean distance of approximate neighbours over exact neighbours.
DEFAULT_EXCESS = 0.02
_ROWS_PER_CELL = 200_000
_SAMPLE_PER_CELL = 64
# Limits the size of both the sample sent to every task and the block searched by one task.
_MAX_VALUES_IN_TASK = 1 << 22
_MAX_FOUND_IN_TASK = 1 << 19
# More landmarks tighten the search radius, so each query is routed to fewer cells.
_ROWS_PER_LANDMARK = 200
_MAX_LANDMARK_VALUES = 1 << 18
_CALIBRATION_QUERIES = 128

_Router = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def exact_neighbors(
    train: DataFrame, queries: DataFrame, k: int = DEFAULT_NEIGHBORS
) -> DataFrame:
    """Find the exact k nearest training rows for each query. Intended for low-dimensional data.

    Cells are built from median splits of a bounded sample. The sample is a subset of the training
    rows, so the distance to a query's k-th nearest sampled row is a safe search radius.

    The radius cannot prune cells when distances tie, as when an extreme outlier compresses the
    range of all other values. Ties are broken by lowest id, so the k lowest-id rows of each cell
    move to an extra cell, and a query skips any cell whose remaining rows cannot outrank its k-th
    nearest row in the extra cell.
    """
    row_count, width = _shape(train)
    max_cells = min(
        MAX_CELLS // 2, max(_MAX_VALUES_IN_TASK // (_SAMPLE_PER_CELL * width), 1)
    )
    num_cells = min(
        max(row_count // _ROWS_PER_CELL, get_total_cores(train.sparkSession)), max_cells
    )
    num_landmarks = min(row_count // _ROWS_PER_LANDMARK, _MAX_LANDMARK_VALUES // width)
    sample_size = max(num_cells * _SAMPLE_PER_CELL, num_landmarks, k)
    sample = _sample_vectors(train, row_count, width, sample_size, DEFAULT_SEED)
    depth = max(
        min(len(sample) // max(_SAMPLE_PER_CELL, k), num_cells).bit_length() - 1, 0
    )
    (tree, _), landmarks, extra_cell = (
        MedianSplitTree.fit(sample, depth),
        SpatialIndex(sample),
        2**depth,
    )

    assigned_df = _assign_training_cells(train, k, tree.cell_of)
    extra_index, cutoff_ids = _lowest_id_rows_per_cell(
        assigned_df, k, extra_cell, width
    )
    in_extra_cell = F.col("id") <= F.lit(cutoff_ids)[F.col("cell")]
    targets = assigned_df.withColumn(
        "cell", F.when(in_extra_cell, extra_cell).otherwise(F.col("cell"))
    )

    def find_candidate_cells(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        squared_radius = landmarks.nearest(vectors, k)[1][:, -1]
        nearest, distances = extra_index.nearest(vectors, k, TIE_DECIMALS)
        query_idx, cell_idx = tree.cells_near(vectors, squared_radius)
        min_dist = tree.least_squared_distance(vectors[query_idx], cell_idx).round(
            TIE_DECIMALS
        )
        kth_dist = distances[query_idx, -1]
        kth_id = extra_index.ids[nearest[query_idx, -1]]
        is_candidate = (min_dist < kth_dist) | (
            (min_dist == kth_dist) & (cutoff_ids[cell_idx] < kth_id)
        )
        extra_query_idx = np.flatnonzero(
            distances[:, 0] <= squared_radius.round(TIE_DECIMALS)
        )
        extra_cell_idx = np.full(len(extra_query_idx), extra_cell)
        return np.append(query_idx[is_candidate], extra_query_idx), np.append(
            cell_idx[is_candidate], extra_cell_idx
        )

    probes = _route_to_cells(
        queries if row_count else queries.limit(0), find_candidate_cells
    )
    return _search(probes, targets, k, width, TIE_DECIMALS)


def approximate_neighbors(
    train: DataFrame,
    queries: DataFrame,
    k: int = DEFAULT_NEIGHBORS,
    excess: float = DEFAULT_EXCESS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Find k approximate nearest neighbours for each query. Intended for high-dimensional data.

    About sqrt(n) training rows serve as cell pivots, and each query probes the cells of its nearest
    pivots. The probe count is calibrated on a sample of queries: it is the smallest count tested
    whose total neighbour distance is within a relative error of ``excess`` of the exact total.
    The distances reported for the returned neighbours are exact.
    """
    row_count, width = _shape(train)
    num_cells = min(math.isqrt(row_count) + 1, MAX_CELLS, _MAX_VALUES_IN_TASK // width)
    pivots = SpatialIndex(
        np.unique(_sample_vectors(train, row_count, width, num_cells, seed), axis=0)
    )
    targets, sample_queries = run_concurrently(
        train.sparkSession,
        lambda: _assign_training_cells(
            train, k, lambda vectors: pivots.nearest(vectors, 1)[0][:, 0]
        ),
        lambda: _sample_vectors(queries, *_shape(queries), _CALIBRATION_QUERIES, seed),
    )
    probe_count = _estimate_probe_count(targets, pivots, sample_queries, k, excess)

    def find_nearest_cells(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        nearest = pivots.nearest(vectors, probe_count)[0]
        return np.repeat(np.arange(len(vectors)), nearest.shape[1]), nearest.ravel()

    probes = _route_to_cells(
        queries if row_count else queries.limit(0), find_nearest_cells
    )
    return _search(probes, targets, k, width, None)


def predict_by_majority_vote(neighbors: DataFrame) -> DataFrame:
    """Add ``neighbor_ids``, ``mean_distance``, and the ``predicted`` label with its ``votes``.

    Votes are unweighted, and ties are broken by the smallest label.
    """
    voted_df = neighbors.selectExpr(
        "*",
        """array_min(transform(neighbors.label, candidate -> named_struct(
               'lack', -size(filter(neighbors.label, other -> other = candidate)),
               'label', candidate))) AS winner""",
    )
    return voted_df.selectExpr(
        "* EXCEPT (winner)",
        "neighbors.id AS neighbor_ids",
        """aggregate(neighbors, 0D, (total, each) -> total + sqrt(each.squared_distance))
           / size(neighbors) AS mean_distance""",
        "winner.label AS predicted",
        "-winner.lack AS votes",
    )


def _shape(points: DataFrame) -> tuple[int, int]:
    [(row_count, width)] = points.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 1)"
    ).collect()
    return row_count, width


def _sample_vectors(
    points: DataFrame, rows: int, width: int, sample_size: int, seed: int
) -> np.ndarray:
    """Randomly sample up to ``sample_size`` vectors. ``rows`` is the row count of ``points``."""
    random_key = uniform("landmarks", "id", seed=seed)
    # Prefilter so that each task does not send its own top ``sample_size`` rows to the driver.
    candidates_df = points.where(random_key * rows < 2 * sample_size + 100)
    sampled_rows = (
        candidates_df.orderBy(random_key, "id")
        .limit(sample_size)
        .select("vector")
        .collect()
    )
    return np.array([row.vector for row in sampled_rows]).reshape(
        len(sampled_rows), width
    )


def _assign_training_cells(
    train: DataFrame, k: int, assign_cells: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    # Ties are broken by lowest id, so only the first k duplicates of a vector can be neighbours.
    eligible_df = top_rows_per_group(train, ["vector"], ["id"], k).drop("rank")
    return _route_to_cells(
        eligible_df, lambda vectors: (np.arange(len(vectors)), assign_cells(vectors))
    )


def _lowest_id_rows_per_cell(
    assigned_df: DataFrame, k: int, num_cells: int, width: int
) -> tuple[SpatialIndex, np.ndarray]:
    """Return an index of each cell's k lowest-id rows, and the highest of those ids per cell."""
    rows = (
        top_rows_per_group(assigned_df, ["cell"], ["id"], k)
        .select("id", "cell", "vector")
        .collect()
    )
    cutoff_ids = np.zeros(num_cells, dtype=np.int64)
    for row in sorted(rows):
        cutoff_ids[row.cell] = row.id
    vectors = np.array([row.vector for row in rows]).reshape(len(rows), width)
    return (
        SpatialIndex(vectors, np.array([row.id for row in rows], dtype=np.int64)),
        cutoff_ids,
    )


def _route_to_cells(points: DataFrame, router: _Router) -> DataFrame:
    """Replicate each point once for every ``cell`` that the router assigns it to."""

    def replicate_to_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_idx, cell_idx = router(as_matrix(batch["vector"]))
            for start in range(0, len(row_idx), batch.num_rows):
                chunk = slice(start, start + batch.num_rows)
                yield batch.take(row_idx[chunk]).append_column(
                    "cell", pa.array(cell_idx[chunk], pa.int32())
                )

    schema = StructType([*points.schema, StructField("cell", IntegerType())])
    return materialize(points.mapInArrow(replicate_to_cells, schema))


def _search(
    probes: DataFrame, targets: DataFrame, k: int, width: int, tie_decimals: int | None
) -> DataFrame:
    def search_block(queries: pa.Table, target_block: pa.Table) -> pa.Table:
        index = SpatialIndex(
            as_matrix(target_block["vector"]), target_block["id"].to_numpy()
        )
        nearest, distances = index.nearest(
            as_matrix(queries["vector"]), k, tie_decimals
        )
        query_idx = np.repeat(np.arange(len(queries)), nearest.shape[1])
        return pa.table(
            {
                "id": queries["id"].take(query_idx),
                "label": queries["label"].take(query_idx),
                "squared_distance": distances.ravel(),
                "neighbor": target_block["id"].take(nearest.ravel()),
                "neighbor_label": target_block["label"].take(nearest.ravel()),
            }
        )

    query_types = dict(probes.dtypes)
    target_types = dict(targets.dtypes)
    schema = (
        f"id {query_types['id']}, label {query_types['label']}, squared_distance double,"
        f" neighbor {target_types['id']}, neighbor_label {target_types['label']}"
    )
    max_targets = _MAX_VALUES_IN_TASK // width
    max_probes = min(max_targets, max(_MAX_FOUND_IN_TASK // k, 1))
    candidates_df = compare_in_blocks(
        probes, targets, search_block, schema, max_probes, max_targets
    )
    top_k_df = top_rows_per_group(
        candidates_df, ["id"], ["squared_distance", "neighbor"], k
    )
    neighbor = F.expr(
        "struct(squared_distance, neighbor AS id, neighbor_label AS label)"
    )
    return top_k_df.groupBy("id", "label").agg(
        F.sort_array(F.collect_list(neighbor)).alias("neighbors")
    )


def _estimate_probe_count(
    targets: DataFrame,
    pivots: SpatialIndex,
    sample_queries: np.ndarray,
    k: int,
    excess: float,
) -> int:
    """Return the smallest tested probe count within ``excess``, using one scan of ``targets``."""
    num_cells = len(pivots.points)
    # Every cell contains at least its pivot, so probing k cells always finds k rows.
    if num_cells <= k or not len(sample_queries):
        return k
    probe_counts = np.unique(np.geomspace(k, num_cells, 12).round().astype(np.int64))
    cell_ranks = np.argsort(
        pivots.nearest(sample_queries, num_cells)[0], axis=1
    ).astype(np.int16)

    def find_top_k_per_probe_count(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_k = np.full((len(probe_counts), len(sample_queries), k), np.inf)
        for batch in batches:
            chunks = approx_squared_distances(
                sample_queries, as_matrix(batch["vector"])
            )
            sq_dists = np.vstack([chunk for _, chunk, _ in chunks]).clip(min=0)
            probe_rank = cell_ranks[:, batch["cell"].to_numpy()]
            for count_idx, probe_count in enumerate(probe_counts):
                candidates = np.hstack(
                    [
                        top_k[count_idx],
                        np.where(probe_rank < probe_count, sq_dists, np.inf),
                    ]
                )
                top_k[count_idx] = np.partition(candidates, k - 1, axis=1)[:, :k]
        count_idx, query_idx, _ = np.indices(top_k.shape).reshape(3, -1)
        yield pa.record_batch(
            {
                "visits": probe_counts[count_idx],
                "trial": query_idx,
                "square": top_k.ravel(),
            }
        )

    candidates_df = targets.select("vector", "cell").mapInArrow(
        find_top_k_per_probe_count, "visits bigint, trial bigint, square double"
    )
    top_k_df = top_rows_per_group(candidates_df, ["visits", "trial"], ["square"], k)
    totals = dict(top_k_df.groupBy("visits").agg(F.sum(F.sqrt("square"))).collect())
    return min(
        probe_count
        for probe_count, total in totals.items()
        if total <= (1 + excess) * totals[num_cells]
    )
