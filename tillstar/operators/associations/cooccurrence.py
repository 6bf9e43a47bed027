"""Co-occurrence counts for pairs of items in the same basket.

Baskets are never exploded into one row per pair. Each task counts pairs in NumPy, in bounded
batches, and emits only the aggregated counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.core.session import get_total_cores

_PAIR_BATCH_SIZE = 1_000_000
_BLOCK_ITEMS = 128


def pair_counts(
    baskets: DataFrame, allowed_items: Sequence[str] | None = None
) -> DataFrame:
    """Return (itemset, baskets) for each co-occurring pair, limited to ``allowed_items`` if given.

    Each sorted basket is split into blocks, and each item in a block is paired with all later
    items in the basket. First blocks are counted without a shuffle. The remaining blocks of large
    baskets are repartitioned to avoid skew, so no single task processes all pairs of such a basket.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        allowed_array = (
            None if allowed_items is None else pa.array(allowed_items, pa.string())
        )
        for batch in batches:
            items = pc.list_flatten(batch["items"])
            row_idx = pc.list_parent_indices(batch["items"]).to_numpy()
            in_block = (
                np.arange(len(items)) - np.searchsorted(row_idx, row_idx) < _BLOCK_ITEMS
            )
            if allowed_array is not None:
                mask = pc.is_in(items, allowed_array).to_numpy(zero_copy_only=False)
                items = items.filter(mask)
                row_idx = row_idx[mask]
                in_block = in_block[mask]
            vocabulary, codes = encode(items)
            starts = np.arange(len(codes)) + 1
            ends = np.where(
                in_block, np.searchsorted(row_idx, row_idx, side="right"), starts
            )
            for low, high, counts in count_pairs(
                codes, starts, ends, np.ones_like(ends)
            ):
                yield pa.record_batch(
                    [vocabulary.take(low), vocabulary.take(high), counts],
                    ["low", "high", "count"],
                )

    block_starts = (
        f"explode(sequence({_BLOCK_ITEMS + 1}, size(items), {_BLOCK_ITEMS})) AS start"
    )
    extra_blocks = baskets.where(F.size("items") > _BLOCK_ITEMS).selectExpr(
        "items", block_starts
    )
    tails = extra_blocks.selectExpr("slice(items, start, size(items)) AS items")
    blocks = baskets.select("items").union(
        tails.repartition(get_total_cores(baskets.sparkSession))
    )
    partial_counts = blocks.mapInArrow(
        count_partition, "low string, high string, count bigint"
    )
    totals = partial_counts.groupBy("low", "high").agg(F.sum("count").alias("baskets"))
    return totals.selectExpr("array(low, high) AS itemset", "baskets")


def encode(items: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ``items``, returning the sorted distinct values and each item's index."""
    vocabulary = items.unique().sort()
    return vocabulary, pc.index_in(items, vocabulary).to_numpy().astype(np.int64)


def count_pairs(
    codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Count pairs of codes[i] with each of codes[starts[i]:ends[i]], weighted by weights[i].

    Yields batches of (code, other code, count). Each distinct pair appears in only one batch.
    """
    fan_out = ends - starts
    sort_order = np.argsort(codes[: len(starts)])
    batch_starts = (
        np.flatnonzero(np.diff(fan_out[sort_order].cumsum() // _PAIR_BATCH_SIZE)) + 1
    )
    split_points = np.unique(
        np.searchsorted(codes[sort_order], codes[sort_order[batch_starts]])
    )

    def pack_pairs(indices: np.ndarray) -> np.ndarray:
        sizes = fan_out[indices]
        other_indices = np.arange(sizes.sum()) + np.repeat(
            ends[indices] - sizes.cumsum(), sizes
        )
        return np.repeat(codes[indices] << 32, sizes) | codes[other_indices]

    for indices in np.split(sort_order, split_points):
        pairs, counts = np.unique(pack_pairs(indices), return_counts=True)
        weighted_indices = indices[weights[indices] > 1]
        extra_counts = np.repeat(
            weights[weighted_indices] - 1, fan_out[weighted_indices]
        )
        np.add.at(
            counts, np.searchsorted(pairs, pack_pairs(weighted_indices)), extra_counts
        )
        yield pairs >> 32, pairs & 0xFFFFFFFF, counts
