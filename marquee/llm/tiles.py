"""Pairwise comparison within candidate blocks of any size, using tiles of bounded size.

A block whose total weight exceeds ``capacity`` is hash-partitioned by member into splits. A tile is either
a single split or a pair of splits, so each pair of members in a block is compared in exactly one tile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, least, lit

from marquee.llm.batches import Record, map_groups
from marquee.llm.frames import adaptive_join
from marquee.operators.tiling import explode_buckets, hash_bucket


def with_split_counts(members: DataFrame, weight: Column, capacity: int) -> DataFrame:
    """Add a ``pieces`` column with the number of splits in each member's ``block``. Singleton blocks are dropped."""
    n_splits = ceil(F.sum(least(weight, lit(capacity))) / capacity).cast("int")
    block_stats = members.groupBy("block").agg(
        n_splits.alias("pieces"), count("*").alias("members")
    )
    return adaptive_join(
        members, block_stats.filter("members > 1").drop("members"), "block"
    )


def map_tiles(
    members: DataFrame,
    member: str,
    function: Callable[[list[Record], list[Record]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Call ``function(left, right)`` on every tile. For a single-split tile, ``left is right``."""

    def process_tile(records: Iterator[Record]) -> Iterable[tuple]:
        tile = list(records)
        low, high = tile[0]["low"], tile[0]["high"]
        left = [record for record in tile if record["piece"] == low]
        right = (
            left
            if low == high
            else [record for record in tile if record["piece"] == high]
        )
        return function(left, right) if left and right else ()

    n_splits = col("pieces")
    replicated = members.withColumn("piece", hash_bucket(n_splits, member)).withColumn(
        "other", explode_buckets(n_splits)
    )
    tiled = replicated.withColumns(
        {"low": least("piece", "other"), "high": greatest("piece", "other")}
    )
    return map_groups(
        tiled.drop("pieces", "other"),
        ["block", "low", "high"],
        [member],
        process_tile,
        schema,
    )
