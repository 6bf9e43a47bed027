"""Language-agnostic document statistics, transformed to be roughly normal within a class.

Counts are log-transformed. Proportions use the arcsine square root transform, which spreads out
values near 0 and 1 and, unlike the logit, needs no smoothing that would depend on text length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tillstar.llm.support.hashing import ngram_hashes, mix64
from tillstar.llm.support.ragged import offsets_from_sizes, parent_indices
from tillstar.llm.support.words import TokenizedTexts, split_words

# One regex per word type; each feature is the fraction of a text's words that match it.
_WORD_TYPE_PATTERNS = {
    "capitals": r"^\P{Ll}*\p{Lu}\P{Ll}*\p{Lu}\P{Ll}*$",
    "without_letters": r"^\PL*$",
    "with_digits": r"\pN",
    "with_symbols": r"[\pS#%&*@_\\]|[!?]{2}",
    "ending_sentences": r"[.!?。]$",
    "short": r"^\pL{1,3}$",
    "overlong": r"^.{25}",
}
STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    *_WORD_TYPE_PATTERNS,
    "stuttered_words",
    "repeated_phrases",
    "repeated_lines",
)
_PHRASE_WORDS = 4


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of ``STATISTICS`` per text; texts with no words get zeros."""
    words = split_words(texts)
    word_counts = np.maximum(words.counts, 1)
    char_counts = words.sums(pc.utf8_length(words.vocabulary).to_numpy()[words.codes])
    line_counts, duplicate_line_fractions = _line_statistics(texts)
    word_type_masks = [
        pc.match_substring_regex(words.vocabulary, pattern).to_numpy(False)[words.codes]
        for pattern in _WORD_TYPE_PATTERNS.values()
    ]
    fractions = [
        words.sums(mask) / word_counts
        for mask in (*word_type_masks, *_find_repetitions(words))
    ]
    lengths = [
        words.counts,
        char_counts / word_counts,
        words.counts / np.maximum(line_counts, 1),
    ]
    return np.vstack(
        [np.log1p(lengths), np.arcsin(np.sqrt([*fractions, duplicate_line_fractions]))]
    ).T


def _find_repetitions(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Flag consecutive duplicate words, and words that start an n-gram seen earlier in the text."""
    text_word_hashes = mix64((parent_indices(words.bounds) << 32) | words.codes)
    is_repeated_word, is_repeated_ngram = np.zeros(
        (2, len(text_word_hashes)), dtype=bool
    )
    is_repeated_word[1:] = text_word_hashes[1:] == text_word_hashes[:-1]
    ngrams = ngram_hashes(text_word_hashes, _PHRASE_WORDS)
    is_repeated_ngram[: len(ngrams)] = pd.Index(ngrams).duplicated()
    return is_repeated_word, is_repeated_ngram


def _line_statistics(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's non-blank line count and the fraction of line bytes in duplicate lines."""
    line_lists = pc.split_pattern(texts, "\n")
    encoded = pc.ascii_trim_whitespace(line_lists.flatten()).dictionary_encode()
    offsets = offsets_from_sizes(line_lists.value_lengths().to_numpy())
    lines = TokenizedTexts(encoded.indices.to_numpy(), offsets, encoded.dictionary)
    line_bytes = pc.binary_length(lines.vocabulary).to_numpy()[lines.codes]
    is_duplicate = pd.Index((parent_indices(offsets) << 32) | lines.codes).duplicated()
    return lines.sums(line_bytes > 0), lines.sums(
        line_bytes * is_duplicate
    ) / np.maximum(lines.sums(line_bytes), 1)
