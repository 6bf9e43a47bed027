"""Exact left-to-right byte-pair encoding (BPE) using backtracking instead of merging.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is
compatible: encoding the pair's text alone gives the same two pieces (Berglund and van der Merwe,
2023). The encoder therefore tries the pieces at each position from longest to shortest, and
backtracks when none is compatible with the previous piece. Only one valid sequence can reach any
position, so failed positions are marked and never revisited, which keeps the running time linear.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain, pairwise

import ahocorasick
import numpy as np

from tillstar.llm.tokens.piece_model import PieceModel

_NO_PIECE = -1
_NO_MERGE = float("-inf")
_MAX_CACHED_PAIRS = 500_000


def merge(text: str, scores: Mapping[str, float]) -> list[str]:
    """Merge characters into pieces, taking the highest-scoring pair first (leftmost on ties)."""
    pieces = list(text)
    pair_scores = [
        scores.get(left + right, _NO_MERGE) for left, right in pairwise(pieces)
    ]
    while pair_scores and (best_score := max(pair_scores)) > _NO_MERGE:
        index = pair_scores.index(best_score)
        merged = pieces[index] = pieces[index] + pieces.pop(index + 1)
        del pair_scores[index]
        if index > 0:
            pair_scores[index - 1] = scores.get(pieces[index - 1] + merged, _NO_MERGE)
        if index < len(pair_scores):
            pair_scores[index] = scores.get(merged + pieces[index + 1], _NO_MERGE)
    return pieces


class BacktrackingEncoder:
    """BPE encoder for a single model, with a cache of piece-pair compatibility checks."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        # These tables are indexed by piece id, with a trailing sentinel entry for ``_NO_PIECE``.
        self._pieces = [""] * (len(model.surfaces) + 1)
        self._next_shorter = [_NO_PIECE] * len(self._pieces)
        self._by_code_point = np.full(sys.maxunicode + 1, _NO_PIECE, dtype=np.int32)
        for piece, piece_id in model.ids.items():
            if len(piece) == 1:
                self._by_code_point[ord(piece)] = piece_id
            else:
                self._automaton.add_word(piece, piece_id)
            self._pieces[piece_id] = piece
            prefixes = (piece[:size] for size in range(len(piece) - 1, 0, -1))
            prefix_ids = (
                model.ids[prefix] for prefix in prefixes if prefix in model.ids
            )
            self._next_shorter[piece_id] = next(prefix_ids, _NO_PIECE)
        self._automaton.make_automaton()
        self._lengths = [len(piece) for piece in self._pieces]
        self._compatible: dict[int, bool] = {}

    def encode(self, words: Sequence[str]) -> Iterator[list[int]]:
        """Yield each word's piece ids, using byte fallback for out-of-vocabulary characters."""
        text = "".join(words)
        longest_ids = self._longest_matches(text)
        failed_bitset = bytearray(len(text) // 8 + 1)
        start = 0
        for word in words:
            end, ids = start + len(word), []
            if _NO_PIECE in longest_ids[start:end]:
                for pos in range(start, end):
                    if longest_ids[pos] == _NO_PIECE:
                        ids += self._search(longest_ids, failed_bitset, start, pos)
                        ids += [
                            self._model.byte_ids[byte] for byte in text[pos].encode()
                        ]
                        start = pos + 1
            yield ids + self._search(longest_ids, failed_bitset, start, end)
            start = end

    def _longest_matches(self, text: str) -> list[int]:
        """Return the id of the longest piece starting at each position.

        Single-character pieces use a lookup table instead of the automaton.
        """
        matches = np.fromiter(chain.from_iterable(self._automaton.iter(text)), np.int32)
        match_ends = matches[0::2]
        piece_ids = matches[1::2]
        # Matches are ordered by end position, so the last match for each start is the longest.
        last_match = np.full(len(text), -1)
        np.maximum.at(
            last_match,
            match_ends + 1 - np.array(self._lengths)[piece_ids],
            np.arange(len(match_ends)),
        )
        longest_ids = self._by_code_point[
            np.frombuffer(text.encode("utf-32-le"), "<u4")
        ]
        longest_ids[last_match >= 0] = piece_ids[last_match[last_match >= 0]]
        return longest_ids.tolist()

    def _search(
        self, longest_ids: list[int], failed_bitset: bytearray, start: int, end: int
    ) -> list[int]:
        """Find the unique sequence of compatible pieces from ``start`` to ``end``."""
        if start == end:
            return []
        lengths = self._lengths
        next_shorter = self._next_shorter
        compatibility_cache = self._compatible
        stride, path = len(lengths), []
        pos = start
        prev_id = _NO_PIECE
        piece_id = longest_ids[start]
        while True:
            next_pos = pos + lengths[piece_id]
            if next_pos <= end and not failed_bitset[next_pos >> 3] & (
                1 << (next_pos & 7)
            ):
                is_compatible = compatibility_cache.get(prev_id * stride + piece_id)
                if is_compatible or (
                    is_compatible is None and self._remerge(prev_id, piece_id)
                ):
                    path.append(piece_id)
                    if next_pos == end:
                        return path
                    pos = next_pos
                    prev_id = piece_id
                    piece_id = longest_ids[next_pos]
                    continue
            while (piece_id := next_shorter[piece_id]) == _NO_PIECE:
                failed_bitset[pos >> 3] |= 1 << (pos & 7)
                piece_id = path.pop()
                pos = pos - lengths[piece_id]
                prev_id = path[-1] if path else _NO_PIECE

    def _remerge(self, prev_id: int, piece_id: int) -> bool:
        """Check whether a piece can follow ``prev_id`` (or come first) and cache the result."""
        if len(self._compatible) >= _MAX_CACHED_PAIRS:
            self._compatible.clear()
        pair = [
            piece for piece in (self._pieces[prev_id], self._pieces[piece_id]) if piece
        ]
        is_compatible = merge("".join(pair), self._model.scores) == pair
        self._compatible[prev_id * len(self._lengths) + piece_id] = is_compatible
        return is_compatible
