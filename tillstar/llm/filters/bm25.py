"""BM25 index with threshold retrieval using block-max WAND (Ding and Suel, 2011).

Scores are normalized: an entry scores 1 for a query containing all its terms, so one threshold
suits short and long entries. Blocks are aligned on entry ids (Dimopoulos et al., 2013). Summing a
query's block maxima therefore prunes most blocks without reading any postings, and WAND searches
the rest. Each step is vectorized across all queries in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillstar.llm.support.ragged import (
    offsets_from_sizes,
    distinct_pairs,
    parent_indices,
    ranges,
    run_offsets,
    slices_by_weight,
)
from tillstar.llm.support.words import TokenizedTexts

_BM25_K1 = 1.2
_BM25_B = 0.75
_BLOCK_ENTRIES = 4
# Impacts are quantized to integers so that sums are order-independent. This is a score of 1.
_SCORE_SCALE = 1 << 24
_MAX_CURSORS_PER_BATCH = 1 << 19

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class CollectionStats:
    """Statistics for the full collection, of which an index may hold a single shard.

    ``holders`` contains document frequencies, aligned with that shard's vocabulary.
    """

    entries: int
    mean_length: float
    holders: np.ndarray

    @classmethod
    def of(cls, words: TokenizedTexts) -> CollectionStats:
        """Compute statistics for a collection consisting of only these texts."""
        num_entries, (terms, _) = len(words.counts), distinct_pairs(
            words.codes, parent_indices(words.bounds)
        )
        doc_freqs = np.bincount(terms, minlength=len(words.vocabulary))
        return cls(num_entries, len(words.codes) / max(num_entries, 1), doc_freqs)


@dataclass(frozen=True)
class Bm25Index:
    """Inverted index with postings sorted by (term, entry), in one segment per term and block.

    A posting is encoded as ``term * entries + entry``. ``term_bounds`` delimits the segments of
    each term and ``segment_bounds`` the postings of each segment.
    """

    entries: int
    terms: pa.Array
    postings: np.ndarray
    impacts: np.ndarray
    term_bounds: np.ndarray
    segment_bounds: np.ndarray
    segment_blocks: np.ndarray
    segment_maxima: np.ndarray

    @classmethod
    def build(
        cls, words: TokenizedTexts, collection_stats: CollectionStats | None = None
    ) -> Bm25Index:
        """Build an index with one entry per text. The input must contain at least one word."""
        stats = collection_stats or CollectionStats.of(words)
        num_entries = len(words.counts)
        lengths = words.counts
        keys = words.codes.astype(np.int64) * num_entries + parent_indices(words.bounds)
        postings, term_freqs = np.unique(keys, return_counts=True)
        term, entry = np.divmod(postings, num_entries)
        doc_freqs = stats.holders[term]
        idf = np.log1p((stats.entries - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = 1 - _BM25_B + _BM25_B * lengths[entry] / stats.mean_length
        weights = (
            idf * term_freqs * (_BM25_K1 + 1) / (term_freqs + _BM25_K1 * length_norm)
        )
        # Sum weights in ascending order so that rounding does not depend on the term codes.
        order = np.argsort(weights)
        impacts = np.ceil(
            _SCORE_SCALE * weights / np.bincount(entry[order], weights[order])[entry]
        )

        segment_bounds = run_offsets(term, entry // _BLOCK_ENTRIES)
        segment_starts = segment_bounds[:-1]
        return cls(
            entries=num_entries,
            terms=words.vocabulary,
            postings=postings,
            impacts=impacts,
            term_bounds=np.searchsorted(
                term[segment_starts], np.arange(len(words.vocabulary) + 1)
            ),
            segment_bounds=segment_bounds,
            segment_blocks=entry[segment_starts] // _BLOCK_ENTRIES,
            segment_maxima=np.maximum.reduceat(impacts, segment_starts),
        )

    def search(self, queries: np.ndarray, terms: np.ndarray, min_score: float) -> Hits:
        """Return all (query, entry, score) hits reaching ``min_score`` for (query, term) pairs."""
        queries, terms = distinct_pairs(queries, terms)
        threshold = max(np.ceil(min_score * _SCORE_SCALE), 1)
        num_blocks = self.entries // _BLOCK_ENTRIES + 1
        segment_counts = np.diff(self.term_bounds)[terms]
        query_offsets = run_offsets(queries)
        hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for batch in slices_by_weight(
            np.diff(offsets_from_sizes(segment_counts)[query_offsets]) + num_blocks,
            _MAX_CURSORS_PER_BATCH,
        ):
            batch_offsets = query_offsets[batch.start : batch.stop + 1]
            pairs = slice(batch_offsets[0], batch_offsets[-1])
            segments = ranges(self.term_bounds[terms[pairs]], segment_counts[pairs])
            # A cell identifies a (query, block) pair.
            cells = (
                np.repeat(
                    parent_indices(batch_offsets) * num_blocks, segment_counts[pairs]
                )
                + self.segment_blocks[segments]
            )
            is_candidate = (
                np.bincount(cells, self.segment_maxima[segments]) >= threshold
            )[cells]
            for cell, entry, score in self._pivot(
                cells[is_candidate], segments[is_candidate], threshold
            ):
                hits.append(
                    (
                        queries[batch_offsets[cell // num_blocks]],
                        entry,
                        score / _SCORE_SCALE,
                    )
                )
        return tuple(np.concatenate(column) for column in zip(*hits, strict=True))

    def scores(self, terms: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """Score the given entries against one query, without applying a threshold."""
        keys = np.unique(terms).astype(np.int64)[:, None] * self.entries + entries
        positions = np.minimum(
            np.searchsorted(self.postings, keys), len(self.postings) - 1
        )
        return (self.impacts[positions] * (self.postings[positions] == keys)).sum(
            axis=0
        ) / _SCORE_SCALE

    def _pivot(
        self, cells: np.ndarray, segments: np.ndarray, threshold: float
    ) -> Iterator[Hits]:
        """Run WAND on each candidate cell, one cursor per segment; yield (cell, entry, score)."""
        cursors = self.segment_bounds[segments]
        while len(cells):
            order = np.argsort(
                cells * self.entries + self.postings[cursors] % self.entries
            )
            cells = cells[order]
            segments = segments[order]
            cursors = cursors[order]
            entries = self.postings[cursors] % self.entries
            cell_offsets = run_offsets(cells)
            cell_starts = cell_offsets[:-1]
            cell_indices = parent_indices(cell_offsets)

            # The pivot is the first entry where the cumulative upper bound reaches the threshold.
            cumulative_maxima = offsets_from_sizes(
                self.segment_maxima[segments].astype(np.int64)
            )
            pivot_indices = (
                np.searchsorted(
                    cumulative_maxima, cumulative_maxima[cell_starts] + threshold
                )
                - 1
            )
            has_pivot = pivot_indices < cell_offsets[1:]
            pivots = entries[np.where(has_pivot, pivot_indices, cell_starts)]
            is_aligned = has_pivot & (entries[cell_starts] == pivots)
            scores = np.add.reduceat(
                self.impacts[cursors] * (entries == pivots[cell_indices]), cell_starts
            )
            is_hit = is_aligned & (scores >= threshold)
            yield cells[cell_starts[is_hit]], pivots[is_hit], scores[is_hit]

            # Advance cursors to the pivot, or past it once it has been scored.
            skips = np.maximum((pivots + is_aligned)[cell_indices] - entries, 0)
            to_advance = np.flatnonzero(skips)
            cursors[to_advance] = np.searchsorted(
                self.postings, self.postings[cursors[to_advance]] + skips[to_advance]
            )
            is_active = has_pivot[cell_indices] & (
                cursors < self.segment_bounds[segments + 1]
            )
            cells = cells[is_active]
            segments = segments[is_active]
            cursors = cursors[is_active]
