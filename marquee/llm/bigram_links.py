"""Bigram counts as sharded, bidirectional adjacency lists, built once and reused across passes.

Links are shuffled and stored as packed arrays, so that Spark copies each shard in bulk instead of link by link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.llm.batches import find_run_starts
from marquee.llm.frames import settled
from marquee.operators.sizing import chunk_count

PARCEL_SCHEMA = "shard int, keys binary, counts binary"
# One row per shard, with its units' successors and predecessors. A self-loop is stored once, as a successor.
_LINK_SCHEMA = (
    "half int, after binary, after_counts binary, before binary, before_counts binary"
)

_LINKS_PER_SHARD = 2_000_000
_LEAST_SPREAD_LINKS = 256

# Link key layout, from high to low bits: direction flag (set for a predecessor), unit id, neighbour id.
_UNIT_BITS = 31
_BEFORE = 1 << 2 * _UNIT_BITS


def compute_shards_per_half(bigram_count: int) -> int:
    """Return the number of shards that each half of the units needs for up to ``bigram_count`` bigrams."""
    return chunk_count(bigram_count, _LINKS_PER_SHARD)


def partition_bigrams(
    first: np.ndarray,
    second: np.ndarray,
    counts: np.ndarray,
    classes: int,
    num_shards: int,
) -> list:
    """Partition bigram counts into ``num_shards`` shards per half, and return the ``PARCEL_SCHEMA`` columns.

    Links are sharded by unit. A skewed unit, whose links alone would fill a shard, is salted by neighbour.
    """
    first, second, not_self_loop = (
        first.astype(np.int64),
        second.astype(np.int64),
        first != second,
    )
    unit = np.append(first, second[not_self_loop])
    neighbour = np.append(second, first[not_self_loop])
    keys, counts = unit << _UNIT_BITS | neighbour, np.append(
        counts, counts[not_self_loop]
    ).astype(np.int64, copy=False)
    keys[len(first) :] |= _BEFORE
    is_skewed = np.bincount(unit) > max(
        _LEAST_SPREAD_LINKS, len(unit) // (2 * num_shards)
    )
    shard_ids = (
        2 * ((unit + neighbour * is_skewed[unit]) % num_shards) + unit // classes % 2
    )
    shard_ids = shard_ids.astype(np.min_scalar_type(2 * num_shards))
    del unit, neighbour
    order = np.argsort(shard_ids, kind="stable")
    shard_rows = [
        order[start:end]
        for start, end in pairwise([*find_run_starts(shard_ids[order]), len(order)])
    ]
    packed = (
        pa.array([values[rows].tobytes() for rows in shard_rows], pa.binary())
        for values in (keys, counts)
    )
    return [
        pa.array([int(shard_ids[rows[0]]) for rows in shard_rows], pa.int32()),
        *packed,
    ]


def aggregate_link_shards(partial_counts: DataFrame, num_shards: int) -> DataFrame:
    """Sum the link counts from :func:`partition_bigrams` per shard, and materialise the result in the workspace."""

    def sum_counts(group: pa.Table) -> pa.Table:
        keys, counts = (
            np.concatenate([*map(_decode_int64_array, group[name])])
            for name in ("keys", "counts")
        )
        order = np.argsort(keys)
        starts = find_run_starts(keys[order])
        keys = keys[order[starts]]
        counts = np.add.reduceat(counts[order], starts)
        split_index = np.searchsorted(keys, _BEFORE)
        after = {"after": keys[:split_index], "after_counts": counts[:split_index]}
        before = {
            "before": keys[split_index:] - _BEFORE,
            "before_counts": counts[split_index:],
        }
        packed = {
            name: pa.array([values.tobytes()], pa.binary())
            for name, values in (after | before).items()
        }
        return pa.table(
            {"half": pa.array([group["shard"][0].as_py() % 2], pa.int32()), **packed}
        )

    by_shard = partial_counts.repartitionById(2 * num_shards, "shard").groupBy("shard")
    return settled(
        partial_counts.sparkSession,
        "links",
        lambda: by_shard.applyInArrow(sum_counts, _LINK_SCHEMA),
    )


def to_link_shards(bigrams: DataFrame, classes: int) -> DataFrame:
    """Convert ``(first, second, count)`` rows to link shards.

    Input that already came from :func:`aggregate_link_shards` is returned unchanged.
    """
    if "half" in bigrams.columns:
        return bigrams
    num_shards = compute_shards_per_half(bigrams.count())

    def shard_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second, counts = (
                batch[name].to_numpy() for name in ("first", "second", "count")
            )
            yield pa.record_batch(
                partition_bigrams(first, second, counts, classes, num_shards),
                ["shard", "keys", "counts"],
            )

    return aggregate_link_shards(
        bigrams.mapInArrow(shard_batches, PARCEL_SCHEMA), num_shards
    )


def unpack_shard(
    links: pa.RecordBatch, row: int, direction: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a shard's units (sorted), neighbours and counts for the ``"after"`` or ``"before"`` direction."""
    keys = _decode_int64_array(links[direction][row])
    return (
        keys >> _UNIT_BITS,
        keys & ((1 << _UNIT_BITS) - 1),
        _decode_int64_array(links[f"{direction}_counts"][row]),
    )


def _decode_int64_array(packed: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), np.int64)
