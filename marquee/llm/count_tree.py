"""An R-tree over the count vectors of sets, and exact intersection sizes for the candidate pairs it returns.

Tokens are hashed into buckets, and each set is represented by its vector of token counts per bucket.
The overlap of two sets is at most the sum of their element-wise minima. The same sum against the upper corner
of a node's bounding box bounds the overlap with every set in its subtree (Zhang, Wu, Wang and Xing, TKDE 2020).
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise
from typing import TypeVar

import numpy as np
from pyspark.sql import Column

from marquee.llm.batches import find_run_starts

Numbers = TypeVar("Numbers", np.ndarray, Column)

FANOUT = 8
_QUERY_BATCH_SIZE = 64


def build_count_vectors(sets: Sequence[np.ndarray], n_buckets: int) -> np.ndarray:
    """Return one vector of per-bucket counts for each set of hashed tokens."""
    return np.array(
        [np.bincount(tokens % n_buckets, minlength=n_buckets) for tokens in sets],
        np.int32,
    )


def meets_jaccard_threshold(
    threshold: Fraction, overlap: Numbers, size: Numbers, other_size: Numbers
) -> Numbers:
    """Return whether the Jaccard similarity is at least ``threshold``, using integer arithmetic."""
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


class CountTree:
    """A packed R-tree: node ``i`` has up to ``FANOUT`` children in the next level, starting at ``i * FANOUT``.

    Each node stores only what the bound needs: its bounding box's upper corner and its minimum set size.
    """

    def __init__(self, points: np.ndarray) -> None:
        self._order = _compute_packing_order(points, np.arange(len(points)))
        corners = points[self._order]
        sizes = corners.sum(axis=1)
        self._levels = [(corners, sizes)]
        while len(corners) > FANOUT:
            child_starts = np.arange(0, len(corners), FANOUT)
            corners = np.maximum.reduceat(corners, child_starts)
            sizes = np.minimum.reduceat(sizes, child_starts)
            self._levels.insert(0, (corners, sizes))

    def candidates(self, queries: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return the pairs that may meet ``threshold`` as two rows: query indices (ascending) and point indices."""
        batches = np.split(
            np.arange(len(queries)),
            range(_QUERY_BATCH_SIZE, len(queries), _QUERY_BATCH_SIZE),
        )
        return np.hstack(
            [self._descend(queries, batch, threshold) for batch in batches]
        )

    def _descend(
        self, queries: np.ndarray, query_ids: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        query_sizes = queries.sum(axis=1)
        nodes = np.zeros_like(query_ids)
        for corners, min_sizes in self._levels:
            children = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            exists = children < len(corners)
            query_ids = np.repeat(query_ids, FANOUT)[exists]
            nodes = children[exists]
            bound = np.minimum(queries[query_ids], corners[nodes]).sum(axis=1)
            may_match = meets_jaccard_threshold(
                threshold,
                bound,
                query_sizes[query_ids],
                np.maximum(min_sizes[nodes], bound),
            )
            query_ids = query_ids[may_match]
            nodes = nodes[may_match]
        return np.array([query_ids, self._order[nodes]])


def compute_intersection_sizes(
    sets: Sequence[np.ndarray], pairs: np.ndarray
) -> np.ndarray:
    """Return the exact intersection size for each column of ``pairs``, using bitsets over the shared tokens."""
    set_ids = np.repeat(np.arange(len(sets)), [len(tokens) for tokens in sets])
    _, token_ids, frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = frequencies[token_ids] > 1
    # Assigning bit positions by descending token frequency packs a set's bits into few 64-bit words.
    bit_positions = np.argsort(np.argsort(-frequencies))[token_ids[is_shared]].astype(
        np.uint64
    )
    bitsets = np.zeros(
        (len(sets), np.count_nonzero(frequencies > 1) // 64 + 1), np.uint64
    )
    np.add.at(
        bitsets,
        (set_ids[is_shared], bit_positions // 64),
        np.uint64(1) << bit_positions % 64,
    )
    sizes = np.zeros(pairs.shape[1], np.int64)
    for start, end in pairwise([*find_run_starts(pairs[0]), pairs.shape[1]]):
        left_bits = bitsets[pairs[0, start]]
        nonzero = np.flatnonzero(left_bits)
        sizes[start:end] = np.bitwise_count(
            bitsets[pairs[1, start:end, None], nonzero] & left_bits[nonzero]
        ).sum(axis=1)
    return sizes


def _compute_packing_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sort along the dimension with the largest range, split into one slice per child, and recurse on each slice."""
    if len(indices) <= FANOUT:
        return indices
    indices = indices[
        np.argsort(
            points[indices, np.ptp(points[indices], axis=0).argmax()], kind="stable"
        )
    ]
    slice_size = FANOUT
    while slice_size * FANOUT < len(indices):
        slice_size *= FANOUT
    return np.concatenate(
        [
            _compute_packing_order(points, indices[i : i + slice_size])
            for i in range(0, len(indices), slice_size)
        ]
    )
