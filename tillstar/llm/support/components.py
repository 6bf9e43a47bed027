"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.support.scratch import Store
from tillstar.operators.relational.lookups import lookup

_EDGES_PER_TASK = 1_000_000


def connected_components(edge_list: DataFrame, store: Store) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest id in its component.

    Root nodes have no output row. High-degree nodes are salted so that their edges are never
    concentrated in a single task.
    """
    endpoints = [F.col(name) for name in edge_list.columns]
    edges = edge_list.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    repartitioned = edges.repartition(edges.count() // _EDGES_PER_TASK + 1)
    edges = store(
        repartitioned.mapInArrow(_contract_local_components, "node bigint, root bigint")
    )
    steps = cycle([_large_star, _small_star])
    while not _has_converged(edges):
        edges = store(next(steps)(edges).distinct())
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    joined = lookup(edges, min_neighbours, ["root"], "left")
    return joined.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    joined = lookup(edges.select("root", "node"), min_neighbours, ["node"])
    return joined.selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root also appears as a node."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (id, as_node)")
    endpoint_stats = endpoints.groupBy("id").agg(
        F.max("as_node").alias("as_node"), F.count("*").alias("uses")
    )
    return endpoint_stats.where("as_node = 1 AND uses > 1").count() == 0


def _contract_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract each component within a partition to a star, reducing the number of iterations."""
    edges = [
        np.empty((0, 2), np.int64),
        *[np.column_stack(batch.columns) for batch in batches],
    ]
    ids, endpoint_indices = np.unique(np.vstack(edges), return_inverse=True)
    left, right = endpoint_indices.reshape(-1, 2).T
    roots = np.arange(len(ids))
    while (roots[left] != roots[right]).any():
        left_roots = roots[left]
        right_roots = roots[right]
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_non_root = roots != np.arange(len(ids))
    yield pa.record_batch({"node": ids[is_non_root], "root": ids[roots[is_non_root]]})
