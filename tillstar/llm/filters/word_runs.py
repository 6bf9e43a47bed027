"""A word n-gram index over a set of texts, for finding verbatim excerpts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tillstar.llm.support.hashing import ngram_hashes, mix64
from tillstar.llm.support.ragged import (
    offsets_from_sizes,
    parent_indices,
    ranges,
    run_offsets,
    run_start_mask,
)
from tillstar.llm.support.words import TokenizedTexts


@dataclass(frozen=True)
class NgramIndex:
    """Sorted ``hashes`` of ``size``-word n-grams, with each one's text index in ``texts``."""

    size: int
    hashes: np.ndarray
    texts: np.ndarray

    @classmethod
    def build(cls, words: TokenizedTexts, size: int) -> NgramIndex:
        starts, counts = words.gram_starts(size)
        hashes = ngram_hashes(mix64(words.codes), size)[starts]
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        text_indices = parent_indices(offsets_from_sizes(counts))[order]
        is_first = run_start_mask(hashes, text_indices)
        return cls(size, hashes[is_first], text_indices[is_first].astype(np.int32))

    def search(
        self,
        term_codes: np.ndarray,
        ngram_starts: np.ndarray,
        section_starts: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Yield (section index, text index) where an n-gram starting in the section is in the text.

        ``term_codes`` are indices into the indexed vocabulary, or -1 for out-of-vocabulary (OOV)
        terms. ``ngram_starts`` and ``section_starts`` must both be sorted in ascending order.
        """
        oov_cumsum = offsets_from_sizes(term_codes < 0)
        ngram_starts = ngram_starts[
            oov_cumsum[ngram_starts] == oov_cumsum[ngram_starts + self.size]
        ]
        if not len(ngram_starts) or not len(self.hashes):
            return
        query_hashes = ngram_hashes(mix64(term_codes), self.size)[ngram_starts]
        match_starts = np.searchsorted(self.hashes, query_hashes)
        is_match = self.hashes.take(match_starts, mode="clip") == query_hashes
        match_starts = match_starts[is_match]
        match_ends = np.searchsorted(self.hashes, query_hashes[is_match], "right")
        section_indices = (
            np.searchsorted(section_starts, ngram_starts[is_match], "right") - 1
        )
        for low, high in pairwise(run_offsets(section_indices)):
            text_indices = self.texts[
                ranges(
                    match_starts[low:high],
                    match_ends[low:high] - match_starts[low:high],
                )
            ]
            yield from (
                (int(section_indices[low]), text_index)
                for text_index in np.unique(text_indices).tolist()
            )
