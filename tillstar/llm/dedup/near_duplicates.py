"""Near-duplicate document clustering with Order MinHash and banded alignment.

Each text is represented as a sequence of word shingles, ignoring case and punctuation. Two texts
share an edge if their edit similarity, 1 - edit distance / longer length, meets the threshold. Each
connected component is a cluster, whose ``class_id`` is its smallest ``doc_id``.

Exact duplicates are merged first. Texts with the same sketch share an LSH bucket and are aligned
with its pivot rather than pairwise, so a large group of near duplicates costs one alignment per
text. If a bucket's other members still span multiple clusters, they are resolved exactly by prefix
filtering: similar texts must share one of their rarest shingles, which excludes texts that only
have boilerplate in common.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.dedup.alignment import max_allowed_edits, are_similar
from tillstar.llm.dedup.order_minhash import (
    label_occurrences,
    hash_shingles,
    compute_sketches,
)
from tillstar.llm.support.components import connected_components
from tillstar.llm.support.documents import (
    select_document_texts,
    map_chunks,
    exclude_documents,
)
from tillstar.llm.support.ragged import (
    to_list_array,
    offsets_from_sizes,
    parent_indices,
)
from tillstar.llm.support.scratch import (
    Store,
    with_fewer_partitions,
    scratch_tables,
    stored,
)
from tillstar.llm.support.words import SYMBOL_DTYPE, pack, split_terms, unpack
from tillstar.operators.relational.lookups import lookup

_INITIAL_EXACT_PIVOTS = 8
_PIVOT_GROWTH = 32


@dataclass(frozen=True)
class NearDuplicateSearch:
    """Similarity criteria and sketch dimensions for near-duplicate detection.

    Each text gets ``tables`` sketches of ``picks`` shingles each. With the defaults, the chance that
    a pair shares no sketch is about 1 in 5,000 at the threshold and 1 in 10**8 at similarity 0.9.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    tables: int = 24
    picks: int = 3

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.tables, self.picks) < 1
            or not 0 < self.similarity <= 1
        ):
            raise ValueError(
                f"Counts have to be positive and the similarity in (0, 1]: {self}"
            )


def cluster_near_duplicates(
    documents: DataFrame, search: NearDuplicateSearch = NearDuplicateSearch()
) -> DataFrame:
    """Cluster the documents and return (doc_id, class_id, is_duplicate) for each row.

    ``is_duplicate`` is true for all but the smallest ``doc_id`` in a cluster. Texts shorter than a
    shingle match only if all their words match, and texts with no words only if they are identical.
    Null and empty texts form one cluster. Duplicate rows get the same result, and extra columns are
    ignored.
    """
    texts = select_document_texts(documents)
    with scratch_tables(documents.sparkSession, "order-minhash") as store_large:
        store = with_fewer_partitions(documents.sparkSession, store_large)
        schema = "doc_id bigint, digest binary, buckets array<bigint>"
        sketches = store_large(
            map_chunks(texts, partial(_build_sketch_rows, search=search), schema)
        )
        representative_aggs = F.min("doc_id").alias("doc_id"), F.first("buckets").alias(
            "buckets"
        )
        representatives = store(sketches.groupBy("digest").agg(*representative_aggs))

        members = _find_lsh_candidates(representatives, store)
        candidates = members.select("doc_id").distinct().hint("shuffle_hash")
        sequences = map_chunks(
            texts.join(candidates, "doc_id"),
            _encode_sequences,
            "doc_id bigint, symbols binary",
        )
        builder = _ClusterBuilder(store_large(sequences), search, store)
        builder.settle_exactly(builder.align_with_pivots(members, pivots=1))

        clusters = store(
            builder.with_classes(representatives).select("digest", "class_id")
        )
        assignments = lookup(sketches.select("doc_id", "digest"), clusters, ["digest"])
        result = assignments.selectExpr(
            "doc_id", "class_id", "doc_id != class_id AS is_duplicate"
        )
        return stored(result, "near-duplicates")


def drop_near_duplicates(
    documents: DataFrame, search: NearDuplicateSearch = NearDuplicateSearch()
) -> DataFrame:
    """Keep the rows with the smallest ``doc_id`` in each cluster, preserving all columns."""
    duplicates = cluster_near_duplicates(documents, search).where("is_duplicate")
    return exclude_documents(documents, duplicates)


class _ClusterBuilder:
    """Builds clusters from bucket members: (doc_id, bucket, rank, class_id, largest_class)."""

    def __init__(
        self, sequences: DataFrame, search: NearDuplicateSearch, store: Store
    ) -> None:
        self.sequences = sequences
        self.search = search
        self.store = store
        self.roots = sequences.selectExpr("doc_id AS node", "doc_id AS root").where(
            "false"
        )

    def with_classes(self, df: DataFrame) -> DataFrame:
        """Add each document's current cluster assignment as ``class_id``."""
        joined = df.join(self.roots.toDF("doc_id", "root"), "doc_id", "left")
        return joined.withColumn("class_id", F.coalesce("root", "doc_id")).drop("root")

    def align_with_pivots(self, members: DataFrame, pivots: int) -> DataFrame:
        """Align up to ``pivots`` members of each bucket with its members from other clusters.

        Any missing edge has an endpoint outside the bucket's largest cluster, so no pivots are drawn
        from that cluster. Returns the non-pivot members of buckets that are still unresolved.
        """
        pivot_candidates = members.where("class_id != largest_class")
        hash_groups = pivot_candidates.groupBy(
            "bucket", F.pmod(F.xxhash64("doc_id"), F.lit(pivots))
        )
        group_pivots = hash_groups.agg(
            F.min(F.struct("rank", "doc_id", "class_id")).alias("pivot")
        )
        bucket_pivots = group_pivots.groupBy("bucket").agg(
            F.collect_list("pivot").alias("pivots")
        )
        with_pivots = lookup(members, self.store(bucket_pivots), ["bucket"])

        exploded = with_pivots.select(
            "doc_id", "class_id", F.explode("pivots").alias("pivot")
        )
        pairs = exploded.where("class_id != pivot.class_id").selectExpr(
            "greatest(doc_id, pivot.doc_id) AS later",
            "least(doc_id, pivot.doc_id) AS earlier",
        )
        edges = self.store(self._verified(self.store(pairs.distinct())))
        if not edges.isEmpty():
            self.roots = connected_components(self.roots.union(edges), self.store)
        non_pivots = with_pivots.where("NOT array_contains(pivots.doc_id, doc_id)")
        remaining = self.with_classes(non_pivots.select("doc_id", "bucket", "rank"))
        return _find_unresolved_buckets(self.store(remaining), self.store)

    def settle_exactly(self, members: DataFrame) -> None:
        """Find all remaining edges between the members' clusters and merge connected clusters."""
        if members.isEmpty():
            return
        prefix_members = self._rarest_shingles(
            self.sequences.join(members, "doc_id", "left_semi")
        )
        members = _find_unresolved_buckets(
            self.store(self.with_classes(prefix_members)), self.store
        )
        pivots = _INITIAL_EXACT_PIVOTS
        while not members.isEmpty():
            members = self.align_with_pivots(members, pivots)
            pivots *= _PIVOT_GROWTH

    def _rarest_shingles(self, sequences: DataFrame) -> DataFrame:
        """Build buckets with no false negatives using prefix filtering (Chaudhuri et al., 2006).

        A text allowed e edits shares one of its e + 1 rarest shingles with any similar text.
        A low ``rank`` indicates a text with little unique content, which makes a good pivot.
        """
        build_rows = partial(_build_shingle_rows, search=self.search)
        schema = "doc_id bigint, bucket bigint, needed int"
        shingles = self.store(map_chunks(sequences, build_rows, schema, "symbols"))
        doc_frequencies = shingles.groupBy("bucket").agg(F.count("*").alias("texts"))
        shared_shingles = lookup(
            shingles, self.store(doc_frequencies.where("texts > 1")), ["bucket"]
        )
        frequency_window = Window.partitionBy("doc_id").orderBy(
            F.desc("texts"), "bucket"
        )
        unbounded_window = frequency_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranked = shared_shingles.withColumns(
            {
                "place": F.row_number().over(frequency_window),
                "reach": F.sum("texts").over(unbounded_window),
            }
        )
        prefix_shingles = ranked.where("place >= needed")
        return prefix_shingles.selectExpr("doc_id", "bucket", "-reach / needed AS rank")

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the candidate pairs whose edit similarity meets the threshold."""
        with_earlier = lookup(
            pairs, self.sequences.toDF("earlier", "symbols"), ["earlier"]
        )
        with_earlier = with_earlier.select("earlier", "later", "symbols")
        sequence_pairs = lookup(
            with_earlier, self.sequences.toDF("later", "later_symbols"), ["later"]
        )
        verify = partial(_verify, search=self.search)
        return map_chunks(sequence_pairs, verify, "node bigint, root bigint", "symbols")


def _find_lsh_candidates(representatives: DataFrame, store: Store) -> DataFrame:
    """Return the members of LSH buckets that contain multiple documents.

    Equivalent to ``_find_unresolved_buckets`` when every text is still a singleton cluster.
    """
    members = representatives.selectExpr("doc_id", "explode(buckets) AS bucket")
    id_ranges = members.groupBy("bucket").agg(F.min("doc_id"), F.max("doc_id"))
    shared_buckets = id_ranges.toDF("bucket", "first", "largest_class").where(
        "first < largest_class"
    )
    candidates = lookup(members, store(shared_buckets.drop("first")), ["bucket"])
    return store(candidates.selectExpr("*", "0 AS rank", "doc_id AS class_id"))


def _find_unresolved_buckets(members: DataFrame, store: Store) -> DataFrame:
    """Return members of buckets spanning multiple clusters, with the bucket's ``largest_class``."""
    cluster_sizes = members.groupBy("bucket", "class_id").count()
    bucket_stats = cluster_sizes.groupBy("bucket").agg(
        F.count("*").alias("classes"),
        F.max_by("class_id", F.struct("count", "class_id")).alias("largest_class"),
    )
    return store(
        lookup(
            members,
            store(bucket_stats.where("classes > 1").drop("classes")),
            ["bucket"],
        )
    )


def _build_sketch_rows(chunk: pa.RecordBatch, search: NearDuplicateSearch) -> tuple:
    words = split_terms(chunk["text"])
    hashes = words.hashes()
    digests = [
        xxhash.xxh3_128_digest(
            hashes[start:end] if start < end else text.as_py().encode()
        )
        for text, (start, end) in zip(
            chunk["text"], pairwise(words.bounds), strict=True
        )
    ]
    shingles, offsets = hash_shingles(hashes, words.bounds, search.shingle_words)
    buckets = compute_sketches(
        label_occurrences(shingles, offsets), offsets, search.tables, search.picks
    )
    has_words = words.counts > 0
    flat_buckets = buckets[has_words].view(np.int64).ravel()
    return (
        chunk["doc_id"],
        digests,
        to_list_array(flat_buckets, offsets_from_sizes(has_words * search.tables)),
    )


def _encode_sequences(chunk: pa.RecordBatch) -> tuple:
    words = split_terms(chunk["text"])
    return chunk["doc_id"], pack(words.symbols(), words.bounds)


def _build_shingle_rows(chunk: pa.RecordBatch, search: NearDuplicateSearch) -> tuple:
    """Return each labelled shingle with the minimum shingle overlap its text needs for a match."""
    shingles, offsets = hash_shingles(
        *unpack(chunk["symbols"], SYMBOL_DTYPE), search.shingle_words
    )
    min_overlaps = [
        count - max_allowed_edits(count, search.similarity)
        for count in np.diff(offsets).tolist()
    ]
    text_indices = parent_indices(offsets)
    labelled = label_occurrences(shingles, offsets)
    return (
        chunk["doc_id"].to_numpy()[text_indices],
        labelled.view(np.int64),
        np.array(min_overlaps)[text_indices],
    )


def _verify(chunk: pa.RecordBatch, search: NearDuplicateSearch) -> list[pa.Array]:
    def to_shingles(packed: pa.BinaryScalar) -> np.ndarray:
        symbols = np.frombuffer(packed.as_py(), SYMBOL_DTYPE)
        return hash_shingles(
            symbols, np.array([0, len(symbols)]), search.shingle_words
        )[0]

    is_similar = [
        are_similar(to_shingles(left), to_shingles(right), search.similarity)
        for left, right in zip(chunk["symbols"], chunk["later_symbols"], strict=True)
    ]
    return chunk.select(["later", "earlier"]).filter(is_similar).columns
