"""Append-only Parquet directories for ingested lines."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from marquee.files import Location


def filter_new_rows(
    path: str, df: DataFrame, keys: Sequence[str], pruning_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of ``df`` whose key is not yet stored at ``path``. Appending only these makes a load idempotent.

    The anti join reads only stored rows within the input's min/max range of ``keys`` and ``pruning_columns``.
    """
    spark = df.sparkSession
    if not Location.of(spark, path).exists():
        return df
    existing_df = spark.read.schema(df.schema).parquet(path)
    columns = [*keys, *pruning_columns]
    ranges = df.agg(*(struct(F.min(name), F.max(name)) for name in columns)).first()
    for name, (low, high) in zip(columns, ranges, strict=True):
        existing_df = existing_df.filter(
            col(name).between(low, high) | col(name).isNull()
        )
    return df.join(existing_df, list(keys), "left_anti").select(df.columns)


def append(
    df: DataFrame, path: str, partition_by: Sequence[str], **metrics: Column
) -> dict[str, Any]:
    """Append ``df`` to ``path`` and return the aggregate ``metrics`` observed during the write."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    observed_df.write.parquet(path, "append", list(partition_by))
    return observation.get
