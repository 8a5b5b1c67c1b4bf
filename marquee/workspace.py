"""Intermediate data storage in the cluster's shared checkpoint directory, which survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from marquee.files import Location
from marquee.session import is_local_mode

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_scope: ContextVar[list[Location] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        root = spark.conf.get(CHECKPOINT_SETTING, None)
        if root is None:
            if not is_local_mode(spark):
                raise ValueError(
                    f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
                )
            root = tempfile.mkdtemp(prefix="marquee-")
            Location.of(spark, root).delete_on_exit()
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory that is deleted when the enclosing scratch scope, or else the application, exits."""
    scratch_dir = (
        Location.of(spark, get_checkpoint_root(spark)) / f"{label}-{uuid.uuid4().hex}"
    )
    scratch_dir.make_folder()
    if (scoped_dirs := _scratch_scope.get()) is None:
        scratch_dir.delete_on_exit()
    else:
        scoped_dirs.append(scratch_dir)
    return str(scratch_dir)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, so that they do not accumulate in long-running jobs."""
    scoped_dirs: list[Location] = []
    token = _scratch_scope.set(scoped_dirs)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for scratch_dir in scoped_dirs:
            scratch_dir.delete()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to a scratch Parquet table and read it back.

    This truncates the lineage, freezes non-deterministic columns, and gives the planner accurate
    size statistics for choosing between a broadcast and a shuffle.
    """
    spark = frame.sparkSession
    scratch_dir = create_scratch_dir(spark, label)
    frame.write.mode("append").parquet(scratch_dir)
    return spark.read.schema(frame.schema).parquet(scratch_dir)


def materialize_with_metrics(
    frame: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics observed in the same pass."""
    observation = Observation()
    observed = frame.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed, label), observation.get


def materialize_with_count(frame: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    materialized, metrics = materialize_with_metrics(frame, label, rows=count("*"))
    return materialized, metrics["rows"]
