"""Filter out suffixes that cannot start a duplicate window before building the suffix tree.

Most suffixes diverge from all others within a few words. Each window is represented by its anchor
(minimizer): its half-length n-gram with the smallest hash. Equal windows have equal anchors, so a
window whose anchor occurs once in the corpus is unique and can be dropped safely. Adjacent windows
tend to share an anchor, so the filter costs about one small row per six words.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.support.documents import map_chunks
from tillstar.llm.support.hashing import ngram_hashes, mix64
from tillstar.llm.support.ragged import (
    offsets_from_sizes,
    range_coverage_mask,
    parent_indices,
    ranges,
    run_offsets,
)
from tillstar.llm.support.words import pack, split_words

_ANCHOR_RUN_SCHEMA = (
    "doc_id bigint, start int, length int, anchor bigint, known_repeated boolean"
)
_SEGMENT_SCHEMA = "doc_id bigint, start int, suffixes int, symbols binary"
# Longer segments are split so that a very long text does not end up in a single row.
_MAX_SEGMENT_SUFFIXES = 1 << 14
_POSITION_MASK = np.uint64((1 << 32) - 1)


def find_candidate_segments(texts: DataFrame, depth: int) -> DataFrame:
    """Return text segments that cover every repeated window of ``depth`` words.

    A segment holds ``suffixes`` consecutive windows beginning at word ``start``, with their word
    hashes in ``symbols``.
    """
    runs = map_chunks(
        texts, partial(_find_anchor_runs, depth=depth), _ANCHOR_RUN_SCHEMA
    )
    runs_with_counts = runs.withColumn(
        "uses", F.count("*").over(Window.partitionBy("anchor"))
    )
    spans = group_spans_by_document(
        runs_with_counts.where("uses > 1 OR known_repeated")
    )
    return map_chunks(
        texts.join(spans, "doc_id"),
        partial(_extract_segments, depth=depth),
        _SEGMENT_SCHEMA,
    )


def group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Aggregate (doc_id, start, length) rows into a list of ``spans`` per document."""
    span_list = F.collect_list(F.struct("start", "length")).alias("spans")
    # Hint a shuffle hash join to avoid sorting the texts.
    return (
        spans.repartition("doc_id")
        .groupBy("doc_id")
        .agg(span_list)
        .hint("shuffle_hash")
    )


def build_span_mask(
    spans: pa.ListArray, offsets: np.ndarray, margin: int = 0
) -> np.ndarray:
    """Return a mask of the words covered by spans, excluding each text's last ``margin`` words."""
    starts, lengths = (field.to_numpy() for field in spans.flatten().flatten())
    text_indices = parent_indices(
        offsets_from_sizes(spans.value_lengths().fill_null(0).to_numpy())
    )
    starts = starts + offsets[text_indices]
    return range_coverage_mask(
        starts,
        np.minimum(starts + lengths, offsets[text_indices + 1] - margin),
        offsets[-1],
    )


def _find_anchor_runs(chunk: pa.RecordBatch, depth: int) -> tuple:
    """Return one row per run of consecutive windows that share an anchor."""
    words = split_words(chunk["text"])
    window_starts, window_counts = words.gram_starts(depth)
    anchor_size = (depth + 1) // 2
    ngrams = ngram_hashes(words.hashes(), anchor_size)
    anchor_positions = _sliding_argmin(ngrams, depth - anchor_size + 1)[window_starts]
    offsets = run_offsets(anchor_positions)
    run_starts = offsets[:-1]
    text_indices = parent_indices(offsets_from_sizes(window_counts))[run_starts]
    doc_ids = chunk["doc_id"].to_numpy()[text_indices]
    starts = window_starts[run_starts] - words.bounds[text_indices]

    # An anchor that repeats within the chunk needs no global count. One run keeps it as its key so
    # that other chunks can match it; the rest get unique keys to avoid skew from frequent passages.
    anchors = pd.Index(ngrams[anchor_positions[run_starts]])
    keys = np.where(
        anchors.duplicated(), mix64(mix64(doc_ids) ^ starts.astype(np.uint64)), anchors
    )
    return (
        doc_ids,
        starts,
        np.diff(offsets),
        keys.view(np.int64),
        anchors.duplicated(keep=False),
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the first minimum in each sliding window of ``width`` hashes."""
    sort_keys = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    minima = sort_keys[: max(len(sort_keys) - width + 1, 0)].copy()
    for offset in range(1, width):
        np.minimum(minima, sort_keys[offset : offset + len(minima)], out=minima)
    return (minima & _POSITION_MASK).astype(np.int64)


def _extract_segments(chunk: pa.RecordBatch, depth: int) -> tuple:
    words = split_words(chunk["text"])
    window_starts = np.flatnonzero(
        build_span_mask(chunk["spans"], words.bounds, margin=depth - 1)
    )
    text_indices = parent_indices(words.bounds)[window_starts]
    offsets = run_offsets(
        window_starts - np.arange(len(window_starts)),
        text_indices,
        window_starts // _MAX_SEGMENT_SUFFIXES,
    )
    starts = window_starts[offsets[:-1]]
    text_indices = text_indices[offsets[:-1]]
    suffix_counts = np.diff(offsets)
    sizes = suffix_counts + depth - 1
    symbols = pack(words.hashes()[ranges(starts, sizes)], offsets_from_sizes(sizes))
    return (
        chunk["doc_id"].to_numpy()[text_indices],
        starts - words.bounds[text_indices],
        suffix_counts,
        symbols,
    )
