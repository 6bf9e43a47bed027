"""Vectorised word tokenization of text columns, with no per-word Python loop."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillstar.llm.support.ragged import offsets_from_sizes, ranges

HASH_DTYPE = np.dtype("<u8")
SYMBOL_DTYPE = np.dtype("<u4")
_SEPARATORS = r"[^\pL\pN\pM]+"
# Scripts that are written without spaces; each of their characters counts as a term.
_UNSPACED_SCRIPTS = r"([\p{Han}\p{Hiragana}\p{Katakana}])"
# Translation table that lowercases ASCII letters and maps non-alphanumeric ASCII to a space.
_FOLD_ASCII = bytes(
    byte if byte > 127 else ord(chr(byte).lower() if chr(byte).isalnum() else " ")
    for byte in range(256)
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words of a batch of texts, with each text's offsets in ``bounds``."""

    codes: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        return hashes[self.codes]

    def symbols(self) -> np.ndarray:
        """Return a 32-bit hash of each word, for comparisons that tolerate a rare collision."""
        return self.hashes().astype(SYMBOL_DTYPE)

    def positions_in(self, value_set: pa.Array) -> np.ndarray:
        """Return each word's index in ``value_set``, or -1 if it is absent."""
        return (
            pc.index_in(self.vocabulary, value_set).fill_null(-1).to_numpy()[self.codes]
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(offsets_from_sizes(values)[self.bounds])

    def gram_starts(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions of each text's ``size``-word n-grams and per-text counts."""
        counts = np.maximum(self.counts - size + 1, 0)
        return ranges(self.bounds[:-1], counts), counts


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary array, which must have no nulls."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and offsets."""
    offsets_buffer = pa.py_buffer(np.ascontiguousarray(offsets, np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack sequences of fixed-width values into a binary column that Spark transfers unparsed."""
    return to_string_array(values.tobytes(), offsets * values.itemsize).view(
        pa.binary()
    )


def unpack(packed: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a column created by ``pack``."""
    data, offsets = utf8_bytes(packed)
    return data.view(dtype), offsets // dtype.itemsize


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, without normalising the words."""
    return _encode_nonempty_words(pc.ascii_split_whitespace(texts))


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Split texts into case-folded alphanumeric terms."""
    data, offsets = utf8_bytes(texts)
    words = split_words(to_string_array(data.tobytes().translate(_FOLD_ASCII), offsets))
    # The Unicode rules are expensive, so apply them only once per distinct word.
    folded = pc.replace_substring(pc.utf8_lower(words.vocabulary), "ß", "ss")
    spaced = pc.replace_substring_regex(folded, _UNSPACED_SCRIPTS, r" \1 ")
    terms_by_word = split_words(pc.replace_substring_regex(spaced, _SEPARATORS, " "))
    term_counts = terms_by_word.counts[words.codes]
    codes = terms_by_word.codes[ranges(terms_by_word.bounds[words.codes], term_counts)]
    return TokenizedTexts(
        codes, offsets_from_sizes(term_counts)[words.bounds], terms_by_word.vocabulary
    )


def split_at_byte_pairs(texts: pa.Array, split_table: np.ndarray) -> TokenizedTexts:
    """Split texts losslessly between adjacent bytes marked in the 256x256 ``split_table``."""
    data, offsets = utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = split_table.ravel()[
        (data[:-1].astype(np.uint16) << 8) | data[1:]
    ]
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    encoded = to_string_array(data, word_offsets).dictionary_encode()
    return TokenizedTexts(
        encoded.indices.to_numpy(),
        np.searchsorted(word_offsets, offsets),
        encoded.dictionary,
    )


def _encode_nonempty_words(word_lists: pa.ListArray) -> TokenizedTexts:
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    encoded = (
        words if is_nonempty.all() else words.filter(is_nonempty)
    ).dictionary_encode()
    offsets = offsets_from_sizes(is_nonempty)[
        offsets_from_sizes(word_lists.value_lengths().to_numpy())
    ]
    return TokenizedTexts(encoded.indices.to_numpy(), offsets, encoded.dictionary)
