"""Check whether two texts are within a bounded edit distance."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance, in code points, is at most ``max_edits``.

    Uses the bit-parallel algorithm of Myers (JACM 1999) on the diagonal band of Hyyrö (2003). A bit vector of
    ``2 * max_edits + 1`` bits holds a column's vertical deltas and shifts down one row per column.
    """
    if abs(len(left) - len(right)) > max_edits:
        return False
    start = _common_prefix_length(left, right)
    left = left[start:][::-1]
    right = right[start:][::-1]
    start = _common_prefix_length(left, right)
    rows, columns = left[start:], right[start:]

    band_mask = (1 << 2 * max_edits + 1) - 1
    # Virtual rows above the matrix mirror those below, so each value in row 0 equals its column index.
    vert_neg = (1 << max_edits) - 1
    vert_pos = band_mask ^ vert_neg
    last_diagonal = 1 << max_edits + len(rows) - len(columns)
    distance = abs(len(rows) - len(columns))
    for column, character in enumerate(columns):
        top = max(column - max_edits, 0)
        in_band = enumerate(
            rows[top : column + max_edits + 1], top - column + max_edits
        )
        matches = sum(1 << bit for bit, other in in_band if other == character)
        diag_zero = (
            ((matches & vert_pos) + vert_pos) ^ vert_pos | matches | vert_neg
        ) & band_mask
        # Values never decrease along a diagonal, so tracking the one that ends in the last cell allows an early exit.
        distance += not diag_zero & last_diagonal
        if distance > max_edits:
            return False
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        diag_shifted = diag_zero >> 1
        vert_pos = (horiz_neg | ~(diag_shifted | horiz_pos)) & band_mask
        vert_neg = diag_shifted & horiz_pos
    return True


def prefilter_by_edit_distance(
    left_texts: Sequence[str], right_texts: Sequence[str], max_edits: int
) -> np.ndarray:
    """Return a boolean matrix of candidate pairs that excludes most distant pairs.

    There are no false negatives, because one edit changes at most four bigram counts.
    """
    rows, columns = (
        np.array([_compute_bigram_parities(text) for text in texts])
        for texts in (left_texts, right_texts)
    )
    return (
        np.bitwise_count(rows[:, None] ^ columns).sum(axis=2, dtype=np.int16)
        <= 4 * max_edits
    )


def choose_segment_bounds(texts: Sequence[str], n_segments: int) -> list[int]:
    """Return the boundaries that split equal-length texts into equally selective segments."""
    codes = np.array([_to_code_points(text) for text in texts])
    match_counts = np.count_nonzero(codes[1:] == codes[:-1], axis=0)
    information = np.cumsum(np.log((len(texts) + 0.1) / (match_counts + 1)))
    split_points = np.searchsorted(
        information, information[-1] * np.arange(1, n_segments) / n_segments, "right"
    )
    return [0, *split_points.tolist(), codes.shape[1]]


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _compute_bigram_parities(text: str) -> np.ndarray:
    """Return a 256-bit signature in which a bit is set if an odd number of the text's bigrams hash to it."""
    codes = _to_code_points(text)
    multiplier = np.uint32(0x9E3779B1)
    counts = np.bincount(
        (codes[:-1] * multiplier + codes[1:]) * multiplier >> 24, minlength=256
    )
    return np.packbits(counts & 1).view(np.uint64)


def _common_prefix_length(left: str, right: str) -> int:
    """Return the common prefix length, using binary search so that long equal substrings are compared in C."""
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        if left[low:middle] == right[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low
