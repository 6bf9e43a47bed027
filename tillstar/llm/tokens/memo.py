"""Memoization of per-word results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import filterfalse, islice
from typing import Generic, TypeVar

import pyarrow as pa

Result = TypeVar("Result")
_MAX_WORDS = 500_000


class WordCache(Generic[Result]):
    """Bounded cache of ``compute_fn`` results, keyed by word."""

    def __init__(self, compute_fn: Callable[[Sequence[str]], Iterable[Result]]) -> None:
        self._work = compute_fn
        self._known: dict[str, Result] = {}
        self._characters = 0

    def results(self, vocabulary: pa.Array) -> list[Result]:
        """Return the result for each word in ``vocabulary``, computing any cache misses."""
        # Text without spaces produces long words, so limit total length as well as entry count.
        if len(self._known) + self._characters // 64 > _MAX_WORDS:
            # Keep the oldest entries on eviction, since frequent words tend to be seen first.
            oldest_entries = islice(self._known.items(), _MAX_WORDS // 2)
            self._known = {
                word: result for word, result in oldest_entries if len(word) < 32
            }
            self._characters = 0
        words = vocabulary.to_numpy(zero_copy_only=False).tolist()
        misses = list(filterfalse(self._known.__contains__, words))
        self._characters += sum(map(len, misses))
        self._known.update(zip(misses, self._work(misses), strict=True))
        return list(map(self._known.__getitem__, words))
