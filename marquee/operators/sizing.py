"""Helpers for deriving chunk and task counts from a measured data size."""

from __future__ import annotations

import math

from pyspark.sql import SparkSession


def chunk_count(total_size: int, chunk_size: int) -> int:
    """Return the number of chunks needed for ``total_size``, with a minimum of one."""
    return max(1, math.ceil(total_size / chunk_size))


def task_count(
    spark: SparkSession, total_size: int, min_per_task: int, max_per_task: int
) -> int:
    """Return a task count that respects ``max_per_task`` and uses all cores if each gets at least ``min_per_task``."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, chunk_count(total_size, min_per_task)
    )
    return max(parallelism, chunk_count(total_size, max_per_task))
