"""Bit-parallel banded edit distance (Hyyrö, 2003)."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_INITIAL_BAND_MARGIN = 12
_BLOCK_CELLS = 1 << 22


def max_allowed_edits(length: int, min_similarity: float) -> int:
    """Return the maximum edit distance that meets the similarity threshold at this length."""
    return math.floor(round(length * (1 - min_similarity), 6))


def are_similar(left: np.ndarray, right: np.ndarray, min_similarity: float) -> bool:
    """Check whether 1 - edit distance / longer length >= ``min_similarity``. The result is exact.

    A narrow band accepts most similar pairs, and counting shared symbols rejects most others. For
    the remaining pairs, the band widens until it covers every alignment within the edit limit.
    """
    longer, shorter = (left, right) if len(left) >= len(right) else (right, left)
    max_edits = max_allowed_edits(len(longer), min_similarity)
    length_diff = len(longer) - len(shorter)
    if (
        length_diff > max_edits
        or np.isin(longer, shorter, invert=True).sum() > max_edits
    ):
        return False
    margin = _INITIAL_BAND_MARGIN
    max_margin = (max_edits - length_diff) // 2
    while banded_edit_distance(longer, shorter, min(margin, max_margin)) > max_edits:
        if margin >= max_margin:
            return False
        margin *= 8
    return True


def banded_edit_distance(longer: np.ndarray, shorter: np.ndarray, margin: int) -> int:
    """Return the minimum alignment cost in a band with ``margin`` extra diagonals on each side.

    The result is an upper bound on the edit distance, and is exact if the band is wide enough.
    ``vertical_pos`` and ``vertical_neg`` are the vertical delta bit vectors: each bit marks a cell
    in the band's current column that costs one more or one less, respectively, than the cell above.
    """
    distance = len(longer) - len(shorter)
    width = distance + 2 * margin + 1
    band_mask = (1 << width) - 1
    final_diagonal = 1 << (margin + distance)
    vertical_neg = (1 << margin) - 1
    vertical_pos = band_mask ^ vertical_neg
    for matches in _match_masks(longer, shorter, margin, width):
        diagonal_zero = (
            (((matches & vertical_pos) + vertical_pos) ^ vertical_pos)
            | matches
            | vertical_neg
        ) & band_mask
        horizontal_pos = vertical_neg | (band_mask ^ (diagonal_zero | vertical_pos))
        shifted = diagonal_zero >> 1
        vertical_pos = (diagonal_zero & vertical_pos) | (
            band_mask ^ (shifted | horizontal_pos)
        )
        vertical_neg = shifted & horizontal_pos
        if not diagonal_zero & final_diagonal:
            distance += 1
    return distance


def _match_masks(
    longer: np.ndarray, shorter: np.ndarray, margin: int, width: int
) -> Iterator[int]:
    """For each symbol of the shorter sequence, yield a bitmask of matches in its band column."""
    columns = sliding_window_view(np.pad(longer, (margin, margin + 1)), width)
    in_bounds = sliding_window_view(
        np.pad(np.ones(len(longer), bool), (margin, margin + 1)), width
    )
    block_size = max(_BLOCK_CELLS // width, 1)
    for start in range(0, len(shorter), block_size):
        block = slice(start, min(start + block_size, len(shorter)))
        matches = (columns[block] == shorter[block, None]) & in_bounds[block]
        packed = np.packbits(matches, axis=1, bitorder="little")
        for row in (
            np.ascontiguousarray(packed).view(f"V{packed.shape[1]}").ravel().tolist()
        ):
            yield int.from_bytes(row, "little")
