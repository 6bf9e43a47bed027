"""Word-level suffix tree of a corpus, built as independent subtrees (Mansour et al., 2011).

Suffixes are partitioned by a prefix just long enough for each group to fit in memory: usually one
word, more after a frequent word. All suffixes under a full-depth node share that prefix, so each
group's subtree can be built and searched independently. Paths are truncated at ``depth`` words; a
longer repeat appears as a sequence of full-depth nodes, one per window.

Tasks have no random access to the corpus, so each suffix is shuffled with its path labels. A label
is a 64-bit fingerprint of a few words, which is more compact and distinguishes them just as well.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.core.frames import union_all
from tillstar.core.session import get_total_cores
from tillstar.llm.support.documents import map_chunks
from tillstar.llm.support.hashing import assign_buckets, ngram_hashes, mix64
from tillstar.llm.support.ragged import parent_indices, ranges, run_offsets
from tillstar.llm.support.scratch import Store
from tillstar.llm.support.words import HASH_DTYPE, pack, unpack
from tillstar.operators.relational.blocks import group_by_tile

_DUPLICATE_LEAF_SCHEMA = (
    "doc_id bigint, start int, source_doc_id bigint, source_start int"
)
_LABEL_WORDS = 5


@dataclass(frozen=True)
class Suffixes:
    """Suffixes from a chunk of segments, with their positions in ``symbols`` and in documents."""

    symbols: np.ndarray
    positions: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, chunk: pa.RecordBatch) -> Suffixes:
        symbols, offsets = unpack(chunk["symbols"], HASH_DTYPE)
        counts = chunk["suffixes"].to_numpy()
        doc_ids = np.repeat(chunk["doc_id"].to_numpy(), counts)
        starts = ranges(chunk["start"].to_numpy(), counts)
        return cls(symbols, ranges(offsets[:-1], counts), doc_ids, starts)


@dataclass(frozen=True)
class PrefixPartitionPlan:
    """Defines which prefix is used as the partition key of each suffix.

    ``crowded`` maps each length to the sorted hashes of hot prefixes, which too many suffixes share
    and which are therefore extended. A prefix that is still hot at full depth is itself a
    full-depth node. Its leaves are salted across all groups, and ``first_leaves`` holds the
    (doc_id, start) of the earliest one.
    """

    depth: int
    groups: int
    crowded: dict[int, np.ndarray] = field(default_factory=dict)
    first_leaves: np.ndarray = field(default_factory=lambda: np.empty((0, 2), np.int64))

    def next_length(self) -> int:
        """The length to which the longest crowded prefixes are extended."""
        return min(2 * max(self.crowded), self.depth) if self.crowded else 1

    def prefixes(self, suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's prefix hash and the indices of those hot at every length so far."""
        hashes = np.zeros(len(suffixes.positions), dtype=np.int64)
        hot_indices = np.arange(len(hashes))
        for length, hot_prefixes in [*self.crowded.items(), (self.next_length(), None)]:
            if not len(hot_indices):
                break
            ngrams = ngram_hashes(suffixes.symbols, length).view(np.int64)
            hashes[hot_indices] = ngrams[suffixes.positions[hot_indices]]
            if hot_prefixes is not None:
                hot_indices = hot_indices[np.isin(hashes[hot_indices], hot_prefixes)]
        return hashes, hot_indices


def find_duplicate_leaves(
    segments: DataFrame, depth: int, group_suffixes: int, waves: int, store: Store
) -> DataFrame:
    """Return all but the earliest leaf of each full-depth node, with the earliest as their source.

    Subtrees are built in up to ``waves`` passes, so only one pass's suffixes are on disk at a time.
    """
    plan = plan_prefix_partitions(segments, depth, group_suffixes)
    waves = min(waves, plan.groups // get_total_cores(segments.sparkSession)) or 1
    results = []
    for wave in range(waves):
        partition_fn = partial(_partition_leaves, plan=plan, wave=wave, waves=waves)
        partitioned = map_chunks(
            segments, partition_fn, "tile bigint, leaves binary", "symbols"
        )
        groups = group_by_tile(partitioned, math.ceil(plan.groups / waves))
        results.append(
            store(
                groups.applyInArrow(
                    lambda group: _search(group, depth), _DUPLICATE_LEAF_SCHEMA
                )
            )
        )
    return union_all(results)


def plan_prefix_partitions(
    segments: DataFrame, depth: int, group_suffixes: int
) -> PrefixPartitionPlan:
    """Double the prefix length, up to ``depth``, until no prefix exceeds a quarter of a group.

    Groups are half full on average. Each length has at most two hot prefixes per group, which
    bounds the data collected to the driver.
    """
    total_suffixes = segments.agg(F.sum("suffixes")).first()[0] or 0
    num_groups = max(
        math.ceil(2 * total_suffixes / group_suffixes),
        get_total_cores(segments.sparkSession),
    )
    plan = PrefixPartitionPlan(depth, num_groups)
    while depth not in plan.crowded:
        count_fn = partial(_count_prefixes, plan=plan)
        counts = map_chunks(
            segments, count_fn, "prefix bigint, suffixes bigint", "symbols"
        )
        totals = counts.groupBy("prefix").agg(F.sum("suffixes").alias("suffixes"))
        hot_prefixes = totals.where(F.col("suffixes") > group_suffixes / 4).toArrow()[
            "prefix"
        ]
        plan = replace(
            plan, crowded={**plan.crowded, plan.next_length(): np.sort(hot_prefixes)}
        )
        if not len(hot_prefixes):
            return plan

    extract_fn = partial(_extract_hot_prefix_leaves, plan=plan)
    leaves = map_chunks(
        segments, extract_fn, "prefix bigint, doc_id bigint, start int", "symbols"
    )
    first_leaves = (
        leaves.groupBy("prefix").agg(F.min(F.struct("doc_id", "start"))).collect()
    )
    return replace(
        plan,
        first_leaves=np.array([leaf for _, leaf in sorted(first_leaves)], np.int64),
    )


def _count_prefixes(chunk: pa.RecordBatch, plan: PrefixPartitionPlan) -> tuple:
    hashes, hot_indices = plan.prefixes(Suffixes.of(chunk))
    return np.unique(hashes[hot_indices], return_counts=True)


def _extract_hot_prefix_leaves(
    chunk: pa.RecordBatch, plan: PrefixPartitionPlan
) -> tuple:
    suffixes = Suffixes.of(chunk)
    hashes, hot_indices = plan.prefixes(suffixes)
    return (
        hashes[hot_indices],
        suffixes.doc_ids[hot_indices],
        suffixes.starts[hot_indices],
    )


def _leaf_dtype(depth: int) -> np.dtype:
    num_labels = math.ceil(depth / _LABEL_WORDS)
    return np.dtype(
        [("doc_id", "<i8"), ("start", "<i4"), ("path", HASH_DTYPE, (num_labels,))]
    )


def _compute_path_labels(
    symbols: np.ndarray, positions: np.ndarray, depth: int
) -> np.ndarray:
    """Return the labels for the ``depth`` words at each position; the last two may overlap."""
    label_size = min(_LABEL_WORDS, depth)
    offsets = np.minimum(np.arange(0, depth, label_size), depth - label_size)
    return ngram_hashes(symbols, label_size)[positions[:, None] + offsets]


def _partition_leaves(
    chunk: pa.RecordBatch, plan: PrefixPartitionPlan, wave: int, waves: int
) -> tuple:
    """Assign the chunk's leaves to groups and return one packed row per group in this wave."""
    suffixes = Suffixes.of(chunk)
    hashes, hot_indices = plan.prefixes(suffixes)
    keys = hashes.astype(np.uint64)
    keys[hot_indices] = mix64(
        mix64(suffixes.doc_ids[hot_indices]) ^ mix64(suffixes.starts[hot_indices])
    )
    group_ids = assign_buckets(keys, plan.groups)

    # Replicate a hot node's earliest leaf to every group that receives any of its leaves.
    node_ids = np.searchsorted(plan.crowded.get(plan.depth, []), hashes[hot_indices])
    _, unique_indices = np.unique(
        node_ids * plan.groups + group_ids[hot_indices], return_index=True
    )
    first_ids, first_starts = plan.first_leaves[node_ids[unique_indices]].T
    positions = np.append(
        suffixes.positions, suffixes.positions[hot_indices[unique_indices]]
    )
    group_ids = np.append(group_ids, group_ids[hot_indices[unique_indices]])

    selected = np.flatnonzero(group_ids % waves == wave)
    selected = selected[np.argsort(group_ids[selected], kind="stable")]
    leaves = np.empty(len(selected), _leaf_dtype(plan.depth))
    leaves["doc_id"] = np.append(suffixes.doc_ids, first_ids)[selected]
    leaves["start"] = np.append(suffixes.starts, first_starts)[selected]
    leaves["path"] = _compute_path_labels(
        suffixes.symbols, positions[selected], plan.depth
    )
    offsets = run_offsets(group_ids[selected])
    return group_ids[selected[offsets[:-1]]] // waves, pack(leaves, offsets)


def build_subtree(paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a subtree as its sorted leaf order and longest common prefix (LCP) array.

    A leaf's LCP is the depth, in labels, of the internal node where it diverges from the previous
    leaf. The leaves under a node of depth d therefore form a run linked by LCPs of at least d.
    """
    depth = paths.shape[1]
    order = np.argsort(
        np.ascontiguousarray(paths).view(f"S{depth * paths.itemsize}").ravel()
    )
    sorted_paths = paths[order]
    mismatches = sorted_paths[1:] != sorted_paths[:-1]
    return order, np.append(
        0, np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), depth)
    )


def _search(group: pa.Table, depth: int) -> pa.Table:
    """Build one group's subtree and return all but the earliest leaf of each full-depth node."""
    leaves, _ = unpack(group["leaves"].combine_chunks(), _leaf_dtype(depth))
    order, lcp = build_subtree(leaves["path"])
    doc_ids = leaves["doc_id"][order]
    starts = leaves["start"][order]

    node_starts = np.flatnonzero(lcp < leaves["path"].shape[1])
    node_ids = parent_indices(np.append(node_starts, len(order)))
    source_ids = np.minimum.reduceat(doc_ids, node_starts)[node_ids]
    candidate_starts = np.where(
        doc_ids == source_ids, starts, np.iinfo(starts.dtype).max
    )
    source_starts = np.minimum.reduceat(candidate_starts, node_starts)[node_ids]
    is_duplicate = (doc_ids != source_ids) | (starts != source_starts)
    columns = [
        doc_ids[is_duplicate],
        starts[is_duplicate],
        source_ids[is_duplicate],
        source_starts[is_duplicate],
    ]
    return pa.table(columns, names=["doc_id", "start", "source_doc_id", "source_start"])
