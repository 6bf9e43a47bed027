"""Cutting feature space into cells, and searching the points that one task holds."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillstar.core.arrays import (
    top_k_per_group,
    approx_squared_distances,
    squared_distances,
)

# Squared distances that agree to this many decimals are tied.
TIE_DECIMALS = 12
_TIE_MARGIN = 2 * 10.0**-TIE_DECIMALS
_POINTS_PER_CELL = 128
# What a search holds at once: queries, their visits to cells, and their candidate neighbours.
_QUERY_BATCH_SIZE = 1 << 14
_PROBE_BATCH_SIZE = 1 << 17
_SHORTLIST_SIZE_THRESHOLD = 1 << 18


@dataclass(frozen=True)
class MedianSplitTree:
    """``depth`` levels of median cuts, stored as a heap, that make ``2**depth`` cells."""

    depth: int
    axes: np.ndarray
    values: np.ndarray

    @classmethod
    def fit(
        cls, points: np.ndarray, depth: int
    ) -> tuple[MedianSplitTree, list[np.ndarray]]:
        """Halve the points along their widest axis, level by level; also gives each cell's rows."""
        axes = []
        values = []
        members = [np.arange(len(points))]
        for _ in range(depth):
            halves = []
            for rows in members:
                axis = np.ptp(points[rows], axis=0).argmax()
                middle = len(rows) // 2
                ranked = rows[np.argpartition(points[rows, axis], middle)]
                axes.append(axis)
                values.append(points[ranked[middle], axis])
                halves += [ranked[:middle], ranked[middle:]]
            members = halves
        return cls(depth, np.array(axes, dtype=np.intp), np.array(values)), members

    def cell_of(self, vectors: np.ndarray) -> np.ndarray:
        """The cell that each vector lies in."""
        rows = np.arange(len(vectors))
        nodes = np.zeros(len(vectors), dtype=np.intp)
        for _ in range(self.depth):
            nodes = (
                2 * nodes + 1 + (vectors[rows, self.axes[nodes]] > self.values[nodes])
            )
        return nodes - len(self.axes)

    def cells_near(
        self, vectors: np.ndarray, squared_reach: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """(vector, cell) indexes for the cells that may hold a point within a vector's reach."""
        reach = np.sqrt(squared_reach + _TIE_MARGIN) * (1 + 1e-9)
        rows = np.arange(len(vectors))
        nodes = np.zeros(len(vectors), dtype=np.intp)
        for _ in range(self.depth):
            offset = vectors[rows, self.axes[nodes]] - self.values[nodes]
            low = offset <= reach[rows]
            high = offset >= -reach[rows]
            nodes = np.concatenate([2 * nodes[low] + 1, 2 * nodes[high] + 2])
            rows = np.concatenate([rows[low], rows[high]])
        return rows, nodes - len(self.axes)

    def least_squared_distance(
        self, vectors: np.ndarray, cells: np.ndarray
    ) -> np.ndarray:
        """For each vector, a squared distance that no point of the cell beside it falls below."""
        rows = np.arange(len(cells))
        nodes = cells + len(self.axes)
        gaps = np.zeros(vectors.shape)
        for _ in range(self.depth):
            is_low, nodes = nodes % 2 == 1, (nodes - 1) // 2
            axes = self.axes[nodes]
            beyond = (vectors[rows, axes] - self.values[nodes]) * np.where(
                is_low, 1, -1
            )
            gaps[rows, axes] = np.maximum(gaps[rows, axes], beyond)
        return np.square(gaps).sum(axis=1) * (1 - 1e-9)


class SpatialIndex:
    """Points with ids, cut into cells so that a search need not look at all of them."""

    def __init__(self, points: np.ndarray, ids: np.ndarray | None = None) -> None:
        self.points = points
        self.ids = np.arange(len(points)) if ids is None else ids
        depth = max((len(points) // _POINTS_PER_CELL).bit_length() - 1, 0)
        # With fewer cuts than features, nearly every cell would have to be searched anyway.
        self.cuts, self.members = MedianSplitTree.fit(
            points, depth if depth >= points.shape[1] else 0
        )
        self.lows = self._corners(np.minimum, np.inf)
        self.highs = self._corners(np.maximum, -np.inf)

    def nearest(
        self, queries: np.ndarray, count: int, tie_decimals: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """The indexes of each query's nearest points, ties by id, and their squared distances."""
        count = min(count, len(self.points))
        nearest = np.empty((len(queries), count), dtype=np.intp)
        distances = np.empty(nearest.shape)
        # Queries that lie together visit the same few cells.
        order = np.argsort(self.cuts.cell_of(queries))
        for start in range(0, len(order), _QUERY_BATCH_SIZE):
            rows = order[start : start + _QUERY_BATCH_SIZE]
            nearest[rows], distances[rows] = self._search(
                queries[rows], count, tie_decimals
            )
        return nearest, distances

    def _corners(self, extreme: np.ufunc, initial: float) -> np.ndarray:
        """One corner of the box around the points below each cut and in each cell, as a heap."""
        cells = [
            extreme.reduce(self.points[rows], initial=initial) for rows in self.members
        ]
        levels = [np.array(cells)]
        for _ in range(self.cuts.depth):
            levels.insert(0, extreme(levels[0][::2], levels[0][1::2]))
        return np.vstack(levels)

    def _search(
        self, queries: np.ndarray, count: int, tie_decimals: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        def best_of(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            query, point = pairs
            distance = squared_distances(queries[query], self.points[point])
            if tie_decimals is not None:
                distance = distance.round(tie_decimals)
            best = top_k_per_group(query, [distance, self.ids[point]], count)
            return pairs[:, best], distance[best]

        # Where nearly all distances tie, the shortlists have to be cut before they pile up.
        shortlists, added = [], 0
        for pairs in self._within_reach(queries, self._reach(queries, count)):
            shortlists.append(pairs)
            added += pairs.shape[1]
            if added > max(_SHORTLIST_SIZE_THRESHOLD, len(queries) * count):
                shortlists = [best_of(np.hstack(shortlists))[0]]
                added = 0
        (_, points), distances = best_of(np.hstack(shortlists))
        return points.reshape(-1, count), distances.reshape(-1, count)

    def _reach(self, queries: np.ndarray, count: int) -> np.ndarray:
        """A squared distance within which each query's own cell has ``count`` points."""
        reach = np.full(len(queries), np.inf)
        own_cells = self.cuts.cell_of(queries)
        for rows, members, squares, error in self._compare(
            queries, np.arange(len(queries)), own_cells
        ):
            if count <= len(members):
                reach[rows] = (
                    np.partition(squares, count - 1, axis=1)[:, count - 1] + error[:, 0]
                )
        return reach

    def _within_reach(
        self, queries: np.ndarray, reach: np.ndarray
    ) -> Iterator[np.ndarray]:
        """(query, point) indexes that include every point within a query's reach, and all ties."""
        at_root = np.arange(len(queries)), np.zeros(len(queries), dtype=np.intp)
        for visits in self._visits(
            queries, (reach + _TIE_MARGIN) * (1 + 1e-9), *at_root
        ):
            for rows, members, squares, error in self._compare(queries, *visits):
                near = np.flatnonzero(
                    squares <= reach[rows, None] + error + _TIE_MARGIN
                )
                yield np.vstack(
                    [rows[near // len(members)], members[near % len(members)]]
                )

    def _visits(
        self,
        queries: np.ndarray,
        reach: np.ndarray,
        rows: np.ndarray,
        nodes: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pieces of (query, cell) indexes for the boxes in reach below some nodes of one level."""
        vectors = queries[rows]
        gaps = vectors - vectors.clip(self.lows[nodes], self.highs[nodes])
        near = np.einsum("ij,ij->i", gaps, gaps) <= reach[rows]
        rows, nodes = rows[near], nodes[near]
        del vectors, gaps
        if len(nodes) and nodes[0] >= len(self.cuts.axes):
            yield rows, nodes - len(self.cuts.axes)
            return
        children = np.concatenate([2 * nodes + 1, 2 * nodes + 2])
        order = np.argsort(children, kind="stable")
        for start in range(0, len(order), _PROBE_BATCH_SIZE):
            part = order[start : start + _PROBE_BATCH_SIZE]
            yield from self._visits(
                queries, reach, rows[part % len(rows)], children[part]
            )

    def _compare(
        self, queries: np.ndarray, visitors: np.ndarray, cells: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Rough distances from queries to the points of the cells that they visit, in pieces."""
        order = np.argsort(cells)
        visited, starts = np.unique(cells[order], return_index=True)
        for cell, rows in zip(
            visited, np.split(visitors[order], starts[1:]), strict=True
        ):
            members = self.members[cell]
            pieces = approx_squared_distances(queries[rows], self.points[members])
            for start, squares, error in pieces:
                yield rows[start : start + len(squares)], members, squares, error
