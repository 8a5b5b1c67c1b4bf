"""Salting helpers that split the cross product of two datasets into tiles of bounded size.

One side is assigned to a tile with :func:`hash_bucket`; the other is replicated to all tiles with
:func:`explode_buckets`.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64

# Above this many tiles per core, a task processes several tiles sequentially.
_TASKS_PER_CORE = 16


def hash_bucket(num_buckets: Column | int, key: Column | str) -> Column:
    """Hash ``key`` to a bucket id from 0 to ``num_buckets - 1``."""
    return pmod(xxhash64(key), lit(num_buckets)).cast("int")


def explode_buckets(num_buckets: Column | int) -> Column:
    """Generate one row per bucket id from 0 to ``num_buckets - 1``."""
    return explode(sequence(lit(0), (lit(num_buckets) - 1).cast("int")))


def repartition_by_tile(df: DataFrame, tiles: int) -> DataFrame:
    """Assign the values of the ``tile`` column to partitions round-robin.

    Spark would otherwise coalesce tiles by byte size, which is a poor estimate of their compute cost.
    """
    num_partitions = min(
        tiles, _TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )
    return df.repartitionById(max(num_partitions, 1), "tile")


def apply_per_tile(
    left: DataFrame,
    right: DataFrame,
    tiles: int,
    function: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup both sides by the ``tile`` column (0 to ``tiles - 1``) and apply ``function`` to each tile.

    Both sides of a tile are held in memory.
    """
    left_tiles, right_tiles = (
        repartition_by_tile(side, tiles).groupBy("tile") for side in (left, right)
    )
    return left_tiles.cogroup(right_tiles).applyInArrow(function, schema)
