"""Exchange clustering: assign words to classes to maximise the corpus likelihood under a class bigram model.

Each word in turn moves to the class that increases the likelihood most (Kneser and Ney, Eurospeech 1993). As in the
distributed variant of Uszkoreit and Brants (ACL 2008), each pass counts how often each word precedes and follows
each class, then reassigns a subset of the words using those counts. Passes alternate between two fixed halves.
Tasks compute the moves in groups of consecutive units, so the result does not depend on the partitioning. Only the
class assignments and the class bigram count matrix are collected and broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from marquee.llm.batches import find_run_starts
from marquee.llm.bigram_links import to_link_shards, unpack_shard
from marquee.llm.frames import get_shuffle_partitions

# Moves are visible immediately within a group, and to other groups in the next pass.
_UNITS_PER_GROUP = 8_192
# A task processes this many groups in lockstep, since a single unit is too little work to vectorise efficiently.
_GROUPS_PER_BUNDLE = 8


def exchange_classes(
    bigrams: DataFrame, n_units: int, classes: int, passes: int
) -> np.ndarray:
    """Cluster units 0 to ``n_units - 1``, numbered with frequent units first, and return the class of each.

    ``bigrams`` holds either ``(first, second, count)`` rows or prebuilt link shards. Each unit that occurs is
    considered for reassignment once every two passes.
    """
    assignments = np.arange(n_units, dtype=np.int32) % classes
    links = to_link_shards(bigrams, classes)
    for pass_idx in range(passes):
        counts = _count_neighbour_classes(
            links.filter(col("half") == pass_idx % 2).drop("half"), assignments, classes
        )
        moves = _moves(
            counts, count_class_bigrams(links, assignments, classes)
        ).toArrow()
        assignments[moves["unit"].to_numpy()] = moves["class"].to_numpy()
    return assignments


def count_class_bigrams(
    links: DataFrame, assignments: np.ndarray, classes: int
) -> np.ndarray:
    """Return a matrix whose entry ``[i, j]`` counts how often class ``i`` is followed by class ``j``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(classes * classes)
        for batch in batches:
            for row in range(batch.num_rows):
                first, second, counts = unpack_shard(batch, row, "after")
                totals += np.bincount(
                    assignments[first] * classes + assignments[second],
                    counts,
                    len(totals),
                )
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    partial_counts = links.select("after", "after_counts").mapInArrow(
        count_partition, "cell bigint, count double"
    )
    cell_totals = partial_counts.groupBy("cell").sum("count").toArrow()
    pairs = np.zeros((classes, classes))
    pairs.flat[cell_totals[0].to_numpy()] = cell_totals[1].to_numpy()
    return pairs


def _count_neighbour_classes(
    links: DataFrame, assignments: np.ndarray, classes: int
) -> DataFrame:
    """Return per-unit partial counts of successor and predecessor classes, with self-loops counted separately."""
    width = 2 * classes + 1

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, row in (
            (batch, row) for batch in batches for row in range(batch.num_rows)
        ):
            directions = unpack_shard(batch, row, "after"), unpack_shard(
                batch, row, "before"
            )
            units = np.union1d(
                *(unit[find_run_starts(unit)] for unit, _, _ in directions)
            )
            totals = np.zeros(len(units) * width)
            for offset, (unit, neighbour, counts) in zip((0, classes), directions):
                starts = find_run_starts(unit)
                indices = np.repeat(
                    np.searchsorted(units, unit[starts]) * width,
                    np.diff(starts, append=len(unit)),
                )
                indices += np.where(
                    unit == neighbour, 2 * classes, offset + assignments[neighbour]
                )
                totals += np.bincount(indices, counts, len(totals))
            sums = pa.ListArray.from_arrays(np.arange(len(units) + 1) * width, totals)
            yield pa.record_batch(
                {
                    "unit": units.astype(np.int64),
                    "class": assignments[units],
                    "sums": sums,
                }
            )

    return links.mapInArrow(
        count_partition, "unit bigint, class int, sums array<double>"
    )


def _moves(counts: DataFrame, pairs: np.ndarray) -> DataFrame:
    """Return ``(unit, class)`` for the units in ``counts`` whose class changes."""
    classes, group_size = len(pairs), _UNITS_PER_GROUP

    def reassign_bundle(bundle: pa.Table) -> pa.Table:
        units, first_rows, inverse = np.unique(
            bundle["unit"].to_numpy(), return_index=True, return_inverse=True
        )
        table = np.zeros((len(units), 2 * classes + 1))
        np.add.at(
            table,
            inverse,
            bundle["sums"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(inverse), -1),
        )
        old_classes = bundle["class"].to_numpy()[first_rows]
        new_classes = _reassign_units(
            old_classes, pairs, table, find_run_starts(units // group_size)
        )
        return pa.table({"unit": units, "class": new_classes}).filter(
            old_classes != new_classes
        )

    bundled = counts.withColumn(
        "bundle", floor(col("unit") / (group_size * _GROUPS_PER_BUNDLE)).cast("int")
    )
    repartitioned = bundled.repartitionById(
        get_shuffle_partitions(counts.sparkSession), "bundle"
    )
    return repartitioned.groupBy("bundle").applyInArrow(
        reassign_bundle, "unit bigint, class int"
    )


def _reassign_units(
    assignments: np.ndarray,
    pairs: np.ndarray,
    table: np.ndarray,
    group_starts: np.ndarray,
) -> np.ndarray:
    """Reassign the units of each group sequentially, using a separate copy of ``pairs`` per group."""
    group_sizes = np.diff(group_starts, append=len(assignments))
    classes = len(pairs)
    starts_by_size = group_starts[np.argsort(-group_sizes)]
    assignments = assignments.copy()
    group_pairs = np.tile(pairs, (len(group_sizes), 1, 1))

    def update_counts(unit_classes: np.ndarray, deltas: np.ndarray) -> None:
        groups = np.arange(len(unit_classes))
        group_pairs[groups, unit_classes] += deltas[:, :classes]
        group_pairs[groups, :, unit_classes] += deltas[:, classes:-1]
        group_pairs[groups, unit_classes, unit_classes] += deltas[:, -1]

    for step in range(group_sizes.max()):
        units = starts_by_size[: np.count_nonzero(group_sizes > step)] + step
        sums = table[units]
        update_counts(assignments[units], -sums)
        # A unit's counts date from the start of the pass and go stale as its neighbours move, so cells can go negative.
        remaining = np.maximum(group_pairs[: len(units)], 0)
        assignments[units] = compute_likelihood_gains(
            remaining, sums[:, :classes], sums[:, classes:-1], sums[:, -1:]
        ).argmax(1)
        update_counts(assignments[units], sums)
    return assignments


def compute_likelihood_gains(
    pairs: np.ndarray,
    successors: np.ndarray,
    predecessors: np.ndarray,
    self_loops: np.ndarray | float,
) -> np.ndarray:
    """Return the log-likelihood gain from adding an unassigned unit to each class. Also accepts a batch of units."""
    diagonal = pairs.diagonal(axis1=-2, axis2=-1)
    row_gain = _row_xlogx_delta(pairs, successors)
    column_gain = _row_xlogx_delta(pairs.mT, predecessors)
    already_counted = _xlogx_delta(diagonal, successors) + _xlogx_delta(
        diagonal, predecessors
    )
    diagonal_correction = (
        _xlogx_delta(diagonal, successors + predecessors + self_loops) - already_counted
    )
    ones = np.ones(pairs.shape[-1])
    row_total_delta = _xlogx_delta(
        pairs @ ones + predecessors, successors.sum(axis=-1, keepdims=True) + self_loops
    )
    column_total_delta = _xlogx_delta(
        ones @ pairs + successors, predecessors.sum(axis=-1, keepdims=True) + self_loops
    )
    return (
        row_gain
        + column_gain
        + diagonal_correction
        - row_total_delta
        - column_total_delta
    )


def _row_xlogx_delta(pairs: np.ndarray, added: np.ndarray) -> np.ndarray:
    """Sum :func:`_xlogx_delta` over each row of ``pairs``, evaluating only the few cells where ``added`` is nonzero."""
    classes = added.shape[-1]
    cells = np.flatnonzero(added)
    units, columns = np.divmod(cells, classes)
    deltas = _xlogx_delta(
        pairs.reshape(-1, classes, classes)[units, :, columns],
        added.ravel()[cells, None],
    )
    indices = units[:, None] * classes + np.arange(classes)
    return np.bincount(indices.ravel(), deltas.ravel(), added.size).reshape(added.shape)


def _xlogx_delta(counts: np.ndarray, added: np.ndarray | float) -> np.ndarray:
    """Return the change in ``n log n``. Counts are integers, so clamping to 1 only makes ``0 log 0`` zero."""
    updated = counts + added
    return updated * np.log(np.maximum(updated, 1)) - counts * np.log(
        np.maximum(counts, 1)
    )
