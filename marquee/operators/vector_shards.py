"""Vector sharding and per-shard upper bounds on query scores."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    floor,
    lit,
    posexplode,
    sqrt,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from marquee.functions.numeric import number_array
from marquee.operators.ranking import number_rows
from marquee.operators.sizing import chunk_count
from marquee.operators.tiling import hash_bucket

_SAMPLES_PER_CELL = 64
# Allows for rounding error, including the cast to single precision, when comparing scores with their upper bound.
_BOUND_TOLERANCE = 1e-6


class ShardBounds(NamedTuple):
    """Each shard's minimum and maximum norm, and the bounding box of its unit vectors."""

    shards: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def best_possible(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's dot products in each shard.

        Unit vectors at distance ``d`` have cosine ``1 - d * d / 2``, and ``d`` is at least the distance to the box.
        """
        norms = np.linalg.norm(queries, axis=1, keepdims=True)
        directions = np.divide(
            queries, norms, out=np.zeros_like(queries), where=norms > 0
        )[:, None, :]
        deltas = directions - directions.clip(self.lows, self.highs)
        cosines = 1 - np.einsum("qsa,qsa->qs", deltas, deltas) / 2 + _BOUND_TOLERANCE
        return norms * cosines * np.where(cosines > 0, self.longest, self.shortest)


def vector_norm(vector: Column | str) -> Column:
    """Return the Euclidean (L2) norm of an array column."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x))


def shard_by_norm(df: DataFrame, shard_size: int) -> DataFrame:
    """Assign ``shard`` by descending norm. When norms vary, most queries only need the first few shards."""
    ranked = number_rows(df, [vector_norm("vector").desc(), "id"])
    return ranked.select(
        "id",
        "vector",
        floor((col("rank_no") - 1) / shard_size).cast("int").alias("shard"),
    )


def shard_by_direction(df: DataFrame, row_count: int, shard_size: int) -> DataFrame:
    """Assign ``shard`` using a k-d tree built on a sample. Cells oversized due to ties are split by id hash."""
    depth = (chunk_count(row_count, shard_size) - 1).bit_length()
    sample = (
        df.orderBy(xxhash64("id"))
        .limit(_SAMPLES_PER_CELL << depth)
        .toArrow()["vector"]
        .to_pylist()
    )
    axes, thresholds = _median_splits(np.array(sample, float), depth)

    def select_child(node: Column, _: Column) -> Column:
        value = col("vector")[number_array(axes, "int")[node]]
        return 2 * node + when(
            value > number_array(thresholds, "double")[node], 2
        ).otherwise(1)

    with_cell = df.withColumn(
        "cell", aggregate(array_repeat(lit(0), depth), lit(0), select_child) - len(axes)
    )
    cell_sizes = dict(with_cell.groupBy("cell").count().collect())
    shard_counts = [
        chunk_count(cell_sizes.get(cell, 0), 2 * shard_size)
        for cell in range(1 << depth)
    ]
    first_shard, num_shards = (
        number_array(values, "int")[col("cell")]
        for values in (np.cumsum(shard_counts) - shard_counts, shard_counts)
    )
    return with_cell.select(
        "id",
        "vector",
        (first_shard + hash_bucket(num_shards, F.hash("id"))).alias("shard"),
    )


def compute_shard_bounds(sharded: DataFrame) -> ShardBounds:
    """Compute each shard's norm and direction bounds. Only a few aggregates per shard and axis are collected."""
    values = sharded.select("shard", vector_norm("vector").alias("length"), "vector")
    values = values.select(
        "shard", "length", posexplode("vector").alias("axis", "value")
    )
    direction = zeroifnull(try_divide("value", "length"))
    bounds = values.groupBy("shard", "axis").agg(
        F.min("length"), F.max("length"), F.min(direction), F.max(direction)
    )
    stats = np.array(sorted(bounds.collect()), float).reshape(-1, 6)
    shards, _, min_norms, max_norms, lows, highs = stats.T.reshape(
        6, -1, int(stats[:, 1].max(initial=0)) + 1
    )
    return ShardBounds(
        shards[:, 0].astype(np.int32), min_norms[:, 0], max_norms[:, 0], lows, highs
    )


def _median_splits(sample: np.ndarray, depth: int) -> tuple[list[int], list[float]]:
    """Return the split axis and threshold of each k-d tree node, in breadth-first order."""
    axes, thresholds, cells = [], [], [sample]
    for node in range((1 << depth) - 1):
        points = cells[node] if len(cells[node]) else np.zeros((1, 1))
        axes.append(int(points.var(axis=0).argmax()))
        thresholds.append(float(np.median(points[:, axes[-1]])))
        is_above = points[:, axes[-1]] > thresholds[-1]
        cells += [points[~is_above], points[is_above]]
    return axes, thresholds
