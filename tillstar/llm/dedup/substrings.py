"""Substring deduplication: remove spans that already occurred earlier in the corpus.

Text is split into words on ASCII whitespace, without normalization. A word is removed if it lies
in a window of ``min_words`` words that also occurs earlier: in a document with a smaller id, or at
an earlier position in the same one. Windows are always matched against the original input.

The suffix tree compares words by 64-bit hashes, so a collision only becomes likely once a span has
billions of distinct continuations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.dedup.suffix_sieve import (
    find_candidate_segments,
    build_span_mask,
    group_spans_by_document,
)
from tillstar.llm.dedup.suffix_trees import find_duplicate_leaves
from tillstar.llm.support.documents import (
    chunk_slices,
    select_document_texts,
    unique_column_name,
    sanitize_text,
)
from tillstar.llm.support.ragged import offsets_from_sizes, parent_indices, ranges
from tillstar.llm.support.scratch import scratch_tables, stored
from tillstar.llm.support.words import to_string_array, utf8_bytes

_REMOVAL_RESULT_SCHEMA = "struct<text: string, n_words: bigint, n_removed: bigint>"
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


@dataclass(frozen=True)
class RepeatSearch:
    """Minimum duplicate length and memory and disk limits for substring deduplication.

    A subtree holds at most roughly ``group_suffixes`` suffixes, using about 200 bytes of memory
    each. More ``waves`` reduce peak disk usage. Neither setting affects the result.
    """

    min_words: int = 20
    group_suffixes: int = 400_000
    waves: int = 4

    def __post_init__(self) -> None:
        if min(self.min_words, self.group_suffixes, self.waves) < 1:
            raise ValueError(f"All settings have to be positive: {self}")


def find_maximal_repeats(
    documents: DataFrame, search: RepeatSearch = RepeatSearch()
) -> DataFrame:
    """Return duplicate spans as (doc_id, start, length, source_doc_id, source_start), in words.

    The source is the earliest occurrence. A span ends where it diverges from its source or matches
    an earlier one, so spans can overlap. Null, empty and short texts produce no spans, and
    duplicate input rows do not match each other.
    """
    with scratch_tables(documents.sparkSession, "suffix-trees") as store:
        segments = store(
            find_candidate_segments(select_document_texts(documents), search.min_words)
        )
        leaves = find_duplicate_leaves(
            segments, search.min_words, search.group_suffixes, search.waves, store
        )
        return stored(_merge_consecutive_leaves(leaves, search.min_words), "repeats")


def remove_duplicate_spans_with_stats(
    documents: DataFrame, search: RepeatSearch = RepeatSearch()
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, original ``n_words`` and ``n_removed``.

    Words are removed with their trailing whitespace; everything else is preserved. Null texts
    become empty strings, duplicate rows get identical results, and other columns are ignored.
    """
    spans = group_spans_by_document(find_maximal_repeats(documents, search))
    texts = select_document_texts(documents).join(spans, "doc_id", "left")
    return texts.select("doc_id", _remove_spans("spans").alias("cut")).select(
        "doc_id", "cut.*"
    )


def remove_duplicate_spans(
    documents: DataFrame, search: RepeatSearch = RepeatSearch()
) -> DataFrame:
    """Remove duplicate spans from ``text``, preserving all rows, columns and null texts.

    See ``remove_duplicate_spans_with_stats`` for how words are removed.
    """
    join_key = unique_column_name(documents, "cut_id")
    spans_col = unique_column_name(documents, "spans")
    spans_df = group_spans_by_document(find_maximal_repeats(documents, search)).toDF(
        join_key, spans_col
    )
    joined = documents.join(spans_df, F.col("doc_id") == F.col(join_key), "left")
    text = F.when(F.col("text").isNotNull(), _remove_spans(spans_col)["text"])
    return joined.withColumn("text", text).drop(join_key, spans_col)


def _merge_consecutive_leaves(leaves: DataFrame, depth: int) -> DataFrame:
    """Merge consecutive leaves with consecutive source positions into a single span."""
    alignment_keys = ["doc_id", "source_doc_id", "shift"]
    with_shift = leaves.repartition("doc_id").withColumn(
        "shift", F.expr("start - source_start")
    )
    rank = F.dense_rank().over(Window.partitionBy(alignment_keys).orderBy("start"))
    runs = with_shift.withColumn("run", F.col("start") - rank).groupBy(
        *alignment_keys, "run"
    )
    spans = runs.agg(F.min("start").alias("start"), F.max("start").alias("last"))
    return spans.selectExpr(
        "doc_id",
        "start",
        f"last - start + {depth} AS length",
        "source_doc_id",
        "start - shift AS source_start",
    )


def _remove_spans(spans: str) -> Column:
    return F.arrow_udf(_remove_spans_from_batch, _REMOVAL_RESULT_SCHEMA)(
        sanitize_text(), spans
    )


def _remove_spans_from_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_spans_from_chunk(texts[chunk], spans[chunk])
            for chunk in chunk_slices(texts)
        ]
    )


def _remove_spans_from_chunk(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    data, byte_offsets = utf8_bytes(texts)
    is_space = _IS_SPACE[data]
    is_boundary = np.append(True, is_space)
    is_boundary[byte_offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & ~is_space)
    word_offsets = np.searchsorted(starts, byte_offsets)
    ends = np.minimum(
        np.append(starts, len(data))[1:], byte_offsets[parent_indices(word_offsets) + 1]
    )

    is_removed = build_span_mask(spans, word_offsets)
    removed_sizes = np.where(is_removed, ends - starts, 0)
    output_bytes = np.delete(
        data, ranges(starts[is_removed], removed_sizes[is_removed])
    )
    fields = {
        "text": to_string_array(
            output_bytes, byte_offsets - offsets_from_sizes(removed_sizes)[word_offsets]
        ),
        "n_words": np.diff(word_offsets),
        "n_removed": np.diff(offsets_from_sizes(is_removed)[word_offsets]),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
