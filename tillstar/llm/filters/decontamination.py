"""Detect training documents contaminated with benchmark items.

The benchmark is indexed and every document passage is run as a query against that index, so the
corpus is scanned but never shuffled. BM25 ignores word order, so each retrieved item is verified
by the n-gram overlap of its question and answer with the text. A short excerpt may get a low BM25
score, so n-grams are also looked up directly. Matching ignores case and punctuation.
"""

from __future__ import annotations

import math
import pickle
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.core.frames import create_local_df, require_columns, union_all
from tillstar.llm.filters.bm25 import Bm25Index, CollectionStats
from tillstar.llm.filters.word_runs import NgramIndex
from tillstar.llm.support.documents import (
    select_document_texts,
    map_chunks_with_setup,
    sanitize_text,
    exclude_documents,
)
from tillstar.llm.support.ragged import offsets_from_sizes, parent_indices, ranges
from tillstar.llm.support.scratch import Store, scratch_tables, stored
from tillstar.llm.support.words import TokenizedTexts, split_terms
from tillstar.schemas import to_ddl

_LEAK_SCHEMA = {
    "doc_id": "bigint",
    "item_id": "bigint",
    "score": "double",
    "question_overlap": "double",
    "answer_overlap": "double",
}
_NGRAM_SIZE = 3
_INDEX_ROW_BYTES = 1 << 14
# No chunk contains the empty term, so it is a sentinel for the row of totals across all chunks.
_ALL_CHUNKS_TERM = ""


@dataclass(frozen=True)
class DecontaminationSettings:
    """Match thresholds and index size limit for benchmark decontamination.

    Questions and answers are indexed in chunks of at most ``piece_words`` words. Passages are twice
    as long and overlap by half, so a copied chunk is fully contained in one of them. A chunk is
    retrieved if its normalized BM25 score for the passage reaches ``min_score``. A question or
    answer matches if ``min_overlap`` of its words are found nearby, and an item has leaked if its
    matching parts total at least ``min_words`` words. A short, common question therefore needs its
    answer to match too. Regardless of score, an item has also leaked if ``verbatim_words``
    consecutive words match exactly.

    A benchmark larger than ``index_bytes`` is searched sequentially in shards of about that size,
    so no process holds more than one index at a time. Each shard requires one corpus scan. Term
    weights are computed over the whole benchmark, so sharding does not affect the results.
    """

    piece_words: int = 64
    min_score: float = 0.45
    min_overlap: float = 0.7
    min_words: int = 8
    verbatim_words: int = 13
    index_bytes: int = 1 << 24


def to_completion_items(items: DataFrame, answer_fraction: float = 0.25) -> DataFrame:
    """Split (item_id, text) items into a ``question`` prompt and a trailing ``answer``.

    Input without a ``text`` column is assumed to be split already and is returned unchanged.
    """
    if "text" not in items.columns:
        return items
    words = F.split(F.trim(sanitize_text()), r"\s+")
    question_length = F.size(words) - F.floor(F.size(words) * answer_fraction).cast(
        "int"
    )
    return items.select(
        "item_id",
        F.array_join(F.slice(words, 1, question_length), " ").alias("question"),
        F.array_join(F.slice(words, question_length + 1, F.size(words)), " ").alias(
            "answer"
        ),
    )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    search: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return one row per document and leaked item, with its maximum score and overlaps (0 to 1).

    The benchmark must have ``item_id``, ``question`` and ``answer``. Null texts are treated as
    empty in both inputs, items shorter than ``min_words`` words never match, duplicate rows and
    items count once, and other columns are ignored. The result is empty if either input is empty.
    """
    require_columns(benchmark, ["item_id", "question", "answer"])
    text_cols = [sanitize_text(name).alias(name) for name in ("question", "answer")]
    items = benchmark.select(F.col("item_id").cast("bigint"), *text_cols).distinct()
    total_bytes = items.selectExpr(
        "sum(octet_length(question) + octet_length(answer) + 16L)"
    ).first()[0]
    num_shards = math.ceil((total_bytes or 0) / search.index_bytes)
    texts = select_document_texts(documents)
    results = [create_local_df(documents.sparkSession, [], _LEAK_SCHEMA)]
    with scratch_tables(documents.sparkSession, "benchmark-hits") as store:
        if num_shards:
            shard_expr = F.pmod(F.xxhash64(*items.columns), F.lit(num_shards))
            indexes = _build_index_shards(
                store(items.withColumn("shard", shard_expr)), search, store
            )
            for shard in range(num_shards):
                index_df = indexes.where(F.col("shard") == shard)
                results.append(_search_shard(texts, index_df, search, store))
        max_exprs = [F.max(name).alias(name) for name in list(_LEAK_SCHEMA)[2:]]
        return stored(
            union_all(results).groupBy("doc_id", "item_id").agg(*max_exprs), "leaks"
        )


def build_contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    search: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return each row's ``contaminated`` flag, leaked item count and maximum overlaps."""
    overlap_cols = ["question_overlap", "answer_overlap"]
    leaks_by_doc = find_leaks(documents, benchmark, search).groupBy("doc_id")
    leak_stats = leaks_by_doc.agg(F.count("*"), *map(F.max, overlap_cols)).toDF(
        "doc_id", "n_items", *overlap_cols
    )
    report = (
        select_document_texts(documents)
        .select("doc_id")
        .join(leak_stats, "doc_id", "left")
        .fillna(0)
    )
    return report.selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", *overlap_cols
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    search: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Drop documents that contain a leaked benchmark item, preserving all columns."""
    return exclude_documents(documents, find_leaks(documents, benchmark, search))


def _build_index_shards(
    items: DataFrame, search: DecontaminationSettings, store: Store
) -> DataFrame:
    """Build each shard's index in a task and store it serialized as (shard, offset, data) rows."""
    term_counts = store(
        items.groupBy("shard").applyInArrow(
            lambda shard_items: _count_terms(shard_items, search),
            "shard bigint, term string, holders bigint, words bigint",
        )
    )
    totals = term_counts.where(F.col("term") == _ALL_CHUNKS_TERM)
    total_entries, total_words = totals.agg(F.sum("holders"), F.sum("words")).first()
    global_doc_freqs = term_counts.groupBy("term").agg(
        F.sum("holders").alias("holders")
    )
    doc_freqs = term_counts.select("shard", "term").join(global_doc_freqs, "term")
    cogrouped = items.groupBy("shard").cogroup(doc_freqs.groupBy("shard"))
    return store(
        cogrouped.applyInArrow(
            lambda shard_items, shard_freqs: _build_packed_index(
                shard_items, shard_freqs, total_entries, total_words, search
            ),
            "shard bigint, offset bigint, data binary",
        )
    )


def _tokenize_items(items: pa.Table) -> TokenizedTexts:
    """Tokenize the items into interleaved questions and answers."""
    interleaved = [
        item[part] for item in items.to_pylist() for part in ("question", "answer")
    ]
    return split_terms(pa.array(interleaved, pa.string()))


def _count_terms(items: pa.Table, search: DecontaminationSettings) -> pa.Table:
    """Count the chunks containing each term of a shard, and the term's total occurrences."""
    chunks, _ = _pieces(_tokenize_items(items), search)
    shard_stats = CollectionStats.of(chunks)
    vocab_size = len(chunks.vocabulary)
    counts = {
        "shard": pa.repeat(items["shard"][0], vocab_size + 1),
        "term": pa.concat_arrays([chunks.vocabulary, pa.array([_ALL_CHUNKS_TERM])]),
        "holders": np.append(shard_stats.holders, shard_stats.entries),
        "words": np.append(
            np.bincount(chunks.codes, minlength=vocab_size), len(chunks.codes)
        ),
    }
    return pa.table(counts)


def _build_packed_index(
    items: pa.Table,
    doc_freqs: pa.Table,
    total_entries: int,
    total_words: int,
    search: DecontaminationSettings,
) -> pa.Table:
    """Build and serialize one shard's index using benchmark-wide statistics.

    A shard with no chunks produces no rows.
    """
    items = items.sort_by("question")
    parts, payload = _tokenize_items(items), b""
    chunks, chunk_to_item = _pieces(parts, search)
    if len(chunk_to_item):
        term_indices = pc.index_in(parts.vocabulary, doc_freqs["term"].combine_chunks())
        global_stats = CollectionStats(
            total_entries,
            total_words / total_entries,
            doc_freqs["holders"].take(term_indices).to_numpy(),
        )
        item_tokens = TokenizedTexts(parts.codes, parts.bounds[::2], parts.vocabulary)
        ngram_index = NgramIndex.build(item_tokens, search.verbatim_words)
        fields = map(vars, (Bm25Index.build(chunks, global_stats), ngram_index, parts))
        payload = pickle.dumps((*fields, chunk_to_item, items["item_id"].to_pylist()))
        payload = zlib.compress(payload, zlib.Z_BEST_SPEED)
    offsets = range(0, len(payload), _INDEX_ROW_BYTES)
    columns = {
        "shard": pa.repeat(items["shard"][0], len(offsets)),
        "offset": pa.array(offsets, pa.int64()),
        "data": pa.array(
            [payload[offset : offset + _INDEX_ROW_BYTES] for offset in offsets],
            pa.binary(),
        ),
    }
    return pa.table(columns)


def _search_shard(
    texts: DataFrame, index_df: DataFrame, search: DecontaminationSettings, store: Store
) -> DataFrame:
    """Broadcast one shard's serialized index, store its hits, then destroy the broadcast."""
    spark = texts.sparkSession
    payload = b"".join(index_df.toArrow().sort_by("offset")["data"].to_pylist())
    if not payload:
        return create_local_df(spark, [], _LEAK_SCHEMA)
    broadcast_index = spark.sparkContext.broadcast(payload)

    def load_searcher() -> _ShardSearcher:
        bm25_fields, ngram_fields, parts_fields, *rest = pickle.loads(
            zlib.decompress(broadcast_index.value)
        )
        return _ShardSearcher(
            Bm25Index(**bm25_fields),
            NgramIndex(**ngram_fields),
            TokenizedTexts(**parts_fields),
            *rest,
            search,
        )

    try:
        return store(map_chunks_with_setup(texts, load_searcher, to_ddl(_LEAK_SCHEMA)))
    finally:
        broadcast_index.destroy()


def _pieces(
    parts: TokenizedTexts, search: DecontaminationSettings
) -> tuple[TokenizedTexts, np.ndarray]:
    """Split questions and answers into chunks; return the chunks and their item indices.

    A part that is too short to be a leak by itself would be retrieved everywhere, so only the
    item's other part is indexed. If both are too short, they are indexed together.
    """
    sizes = parts.counts.reshape(-1, 2)
    both_short = sizes.max(axis=1) < search.min_words
    sizes[both_short, 0] += sizes[both_short, 1]
    sizes = np.where(sizes >= search.min_words, sizes, 0).ravel()

    chunk_counts = -(-sizes // search.piece_words)
    part_indices = parent_indices(offsets_from_sizes(chunk_counts))
    relative_starts = (
        ranges(np.zeros_like(chunk_counts), chunk_counts)
        * sizes[part_indices]
        // chunk_counts[part_indices]
    )
    chunk_offsets = np.append(
        offsets_from_sizes(sizes)[part_indices] + relative_starts, sizes.sum()
    )
    return (
        TokenizedTexts(
            parts.codes[ranges(parts.bounds[:-1], sizes)],
            chunk_offsets,
            parts.vocabulary,
        ),
        part_indices // 2,
    )


@dataclass(frozen=True)
class _ShardSearcher:
    """Matches documents against one shard; ``parts`` holds each item's question and answer."""

    index: Bm25Index
    runs: NgramIndex
    parts: TokenizedTexts
    item_of_piece: np.ndarray
    item_ids: list[int | None]
    search: DecontaminationSettings

    def __call__(self, batch: pa.RecordBatch) -> list[list]:
        words = split_terms(batch["text"])
        stride = self.search.piece_words
        terms = words.positions_in(self.index.terms)
        passage_counts = np.maximum((words.counts - 1) // stride, 1)
        text_indices = parent_indices(offsets_from_sizes(passage_counts))
        starts = (
            words.bounds[text_indices]
            + ranges(np.zeros_like(passage_counts), passage_counts) * stride
        )
        ends = np.minimum(starts + 2 * stride, words.bounds[text_indices + 1])

        in_vocab_positions = np.flatnonzero(terms >= 0)
        query_starts = np.searchsorted(in_vocab_positions, starts)
        query_ends = np.searchsorted(in_vocab_positions, ends)
        query_terms = terms[in_vocab_positions][
            ranges(query_starts, query_ends - query_starts)
        ]
        hits = self.index.search(
            parent_indices(offsets_from_sizes(query_ends - query_starts)),
            query_terms,
            self.search.min_score,
        )

        candidate_scores = {}
        for passage, chunk_id, score in zip(*hits, strict=True):
            pair = int(passage), int(self.item_of_piece[chunk_id])
            candidate_scores[pair] = max(score, candidate_scores.get(pair, 0.0))
        for passage, item in self.runs.search(
            terms, words.gram_starts(self.runs.size)[0], starts
        ):
            chunk_ids = np.arange(
                *np.searchsorted(self.item_of_piece, [item, item + 1])
            )
            if len(chunk_ids) and (passage, item) not in candidate_scores:
                passage_terms = terms[
                    in_vocab_positions[query_starts[passage] : query_ends[passage]]
                ]
                candidate_scores[passage, item] = self.index.scores(
                    passage_terms, chunk_ids
                ).max()

        doc_ids, leaks = batch["doc_id"].to_pylist(), []
        for (passage, item), score in candidate_scores.items():
            text_index = text_indices[passage]
            question = self._part(2 * item)
            answer = self._part(2 * item + 1)
            margin = len(question) + len(answer)
            start = max(starts[passage] - margin, words.bounds[text_index])
            context = terms[
                start : min(ends[passage] + margin, words.bounds[text_index + 1])
            ].tolist()
            if overlaps := self._verify(question, answer, context):
                leaks.append(
                    (
                        doc_ids[text_index],
                        self.item_ids[item],
                        min(score, 1.0),
                        *overlaps,
                    )
                )
        return [[leak[field] for leak in leaks] for field in range(len(_LEAK_SCHEMA))]

    def _verify(
        self, question: list[int], answer: list[int], context: list[int]
    ) -> list[float]:
        """Return the question and answer overlaps if the item has leaked, else an empty list."""
        parts, search = (question, answer), self.search
        overlaps = [_ngram_overlap(part, context) for part in parts]
        matched_parts = compress(
            parts, [overlap >= search.min_overlap for overlap in overlaps]
        )
        if sum(map(len, matched_parts)) >= search.min_words:
            return overlaps
        return (
            overlaps
            if _find_shared_ngrams(question + answer, context, search.verbatim_words)
            else []
        )

    def _part(self, part_index: int) -> list[int]:
        return self.parts.codes[
            self.parts.bounds[part_index] : self.parts.bounds[part_index + 1]
        ].tolist()


def _ngram_overlap(part: list[int], text: list[int]) -> float:
    """Return the fraction of words in ``part`` covered by n-grams that also occur in ``text``."""
    ngram_size = min(_NGRAM_SIZE, len(part))
    covered_positions = {
        start + offset
        for start in _find_shared_ngrams(part, text, ngram_size)
        for offset in range(ngram_size)
    }
    return len(covered_positions) / max(len(part), 1)


def _find_shared_ngrams(part: list[int], text: list[int], ngram_size: int) -> list[int]:
    """Return the start positions in ``part`` of n-grams that also occur in ``text``."""

    def iter_ngrams(words: list[int]) -> Iterator[tuple]:
        return zip(*[words[offset:] for offset in range(ngram_size)], strict=False)

    text_ngrams = set(iter_ngrams(text))
    return [
        start for start, ngram in enumerate(iter_ngrams(part)) if ngram in text_ngrams
    ]
