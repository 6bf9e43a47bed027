"""Document fingerprinting with content-defined chunking (Xia et al., 2016).

A chunk ends where a gear hash of the preceding bytes has enough leading zero bits. Boundaries
depend on content, so an insertion changes only nearby chunks. Chunk sizes are normalised: the
boundary condition is stricter before the target size and looser after it. A fingerprint is the set
of a text's chunk digests, each with its length, so comparisons can weight chunks by size in bytes.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.columns import ColumnOrName, column
from tillstar.llm.support.documents import (
    chunk_slices,
    select_document_texts,
    map_chunks,
    sanitize_text,
)
from tillstar.llm.support.hashing import mix64
from tillstar.llm.support.ragged import to_list_array, parent_indices, run_start_mask
from tillstar.llm.support.words import utf8_bytes

_GEAR_TABLE = mix64(np.arange(256)).astype(np.uint16)
_HASH_BITS = 16
# A boundary requires this many more zero bits before the target size, and this many fewer after it.
_NORMALISATION_LEVEL = 1
# A fingerprint entry packs a 48-bit digest followed by a 16-bit chunk length.
_LENGTH_MASK = 0xFFFF


@dataclass(frozen=True)
class ChunkSizes:
    """Minimum, target and maximum chunk sizes in bytes. A text's last chunk may be smaller."""

    least: int = 16
    usual: int = 64
    most: int = 256

    def __post_init__(self) -> None:
        if not (_HASH_BITS <= self.least <= self.usual <= self.most < 1 << 15):
            raise ValueError(
                f"Sizes have to ascend from {_HASH_BITS} to under 32768: {self}"
            )


def chunk_documents(
    documents: DataFrame, sizes: ChunkSizes = ChunkSizes()
) -> DataFrame:
    """Return one (doc_id, start, length, digest) row per chunk, measured in UTF-8 bytes.

    Null and empty texts have no chunks, duplicate rows repeat theirs, and extra columns are ignored.
    """
    schema = "doc_id bigint, start bigint, length int, digest bigint"
    return map_chunks(
        select_document_texts(documents),
        partial(_build_chunk_rows, sizes=sizes),
        schema,
    )


def fingerprint(text: ColumnOrName, sizes: ChunkSizes = ChunkSizes()) -> Column:
    """Return a sorted array of a text's distinct chunk digests; empty for null or empty text."""

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_fingerprints(texts[row_slice], sizes)
                for row_slice in chunk_slices(texts)
            ]
        )

    return F.arrow_udf(fingerprint_batch, "array<bigint>")(sanitize_text(text))


def containment(query: ColumnOrName, reference: ColumnOrName) -> Column:
    """Return the byte-weighted fraction of the ``query`` fingerprint's chunks in ``reference``.

    An empty ``query`` scores 1 if ``reference`` is also empty, and 0 otherwise.
    """
    query = column(query)
    reference = column(reference)
    ratio = F.try_divide(
        _total_chunk_bytes(F.array_intersect(query, reference)),
        _total_chunk_bytes(query),
    )
    return F.coalesce(ratio, (F.size(reference) == 0).cast("double"))


def format_fingerprint(entries: ColumnOrName) -> Column:
    """Format a fingerprint as a comma-separated string of hex entries."""
    return F.array_join(F.transform(column(entries), lambda entry: F.hex(entry)), ",")


def _total_chunk_bytes(entries: Column) -> Column:
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        entries, zero, lambda total, entry: total + entry.bitwiseAND(_LENGTH_MASK)
    )


def _gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + gear[byte]`` at every byte, doubling the window each pass."""
    hashes, window_size = _GEAR_TABLE[data], 1
    while window_size < _HASH_BITS:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def _find_chunk_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, sizes: ChunkSizes
) -> list[int]:
    """Return the boundary offsets of all chunks.

    The minimum chunk size covers the hash window, so adjacent texts do not affect each other.
    """
    hashes = _gear_hashes(data)
    zero_bits = sizes.usual.bit_length() - 1
    strict_candidates, loose_candidates = (
        [
            *(np.flatnonzero(hashes < 1 << (_HASH_BITS - bits)) + 1).tolist(),
            len(data) + sizes.most,
        ]
        for bits in (zero_bits + _NORMALISATION_LEVEL, zero_bits - _NORMALISATION_LEVEL)
    )
    boundaries = [0]
    min_size = sizes.least
    target_size = sizes.usual
    max_size = sizes.most
    for start, end in pairwise(text_offsets.tolist()):
        while start < end:
            boundary = strict_candidates[
                bisect_left(strict_candidates, start + min_size)
            ]
            if boundary > start + target_size:
                boundary = loose_candidates[
                    bisect_left(loose_candidates, start + target_size + 1)
                ]
            start = min(boundary, start + max_size, end)
            boundaries.append(start)
    return boundaries


def _compute_chunks(
    texts: pa.Array, sizes: ChunkSizes
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each chunk's text index, start offset within that text, and fingerprint entry."""
    data, text_offsets = utf8_bytes(texts)
    raw, boundaries = data.tobytes(), _find_chunk_boundaries(data, text_offsets, sizes)
    digests = [
        xxhash.xxh3_64_intdigest(raw[start:end]) for start, end in pairwise(boundaries)
    ]
    boundaries = np.array(boundaries)
    entries = (np.array(digests, np.uint64).view(np.int64) & ~_LENGTH_MASK) | np.diff(
        boundaries
    )
    text_indices = parent_indices(np.searchsorted(boundaries, text_offsets))
    return text_indices, boundaries[:-1] - text_offsets[text_indices], entries


def _build_chunk_rows(chunk: pa.RecordBatch, sizes: ChunkSizes) -> tuple:
    text_indices, starts, entries = _compute_chunks(chunk["text"], sizes)
    return (
        chunk["doc_id"].to_numpy()[text_indices],
        starts,
        entries & _LENGTH_MASK,
        entries,
    )


def _compute_fingerprints(texts: pa.Array, sizes: ChunkSizes) -> pa.ListArray:
    text_indices, _, entries = _compute_chunks(texts, sizes)
    entries = entries[np.lexsort((entries, text_indices))]
    distinct_mask = run_start_mask(text_indices, entries)
    return to_list_array(
        entries[distinct_mask],
        np.searchsorted(text_indices[distinct_mask], np.arange(len(texts) + 1)),
    )
