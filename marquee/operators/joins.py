"""Joins that tolerate heavy data skew, such as a single key holding a third of the rows."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from marquee.operators.sizing import chunk_count
from marquee.operators.tiling import explode_buckets, hash_bucket

MAX_BROADCAST_BYTES_KEY = "spark.marquee.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

# Estimated size of a row with a few numeric columns in a broadcast hash table.
NARROW_ROW_BYTES = 48

# A hot key is split into salt buckets of a quarter of the average partition size, subject to this minimum.
LEAST_ROWS_PER_SALT = 5_000
_SALTS_PER_TASK = 4
# Any key beyond this limit holds under 1% of the rows, and adaptive query execution (AQE) can still split it.
_MAX_HOT_KEYS = 100


def fits_broadcast(spark: SparkSession, size_bytes: float) -> bool:
    """Return whether a table of this size is within the broadcast threshold."""
    return size_bytes <= int(
        spark.conf.get(MAX_BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES))
    )


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate that estimates the uncompressed size of a DataFrame of numeric and string columns."""
    string_sizes = (
        zeroifnull(octet_length(name)) for name, dtype in df.dtypes if dtype == "string"
    )
    return coalesce(
        F.sum(sum(string_sizes, lit(NARROW_ROW_BYTES).cast("bigint"))), lit(0)
    )


def measure_bytes(df: DataFrame) -> int:
    """Evaluate :func:`total_bytes` in a separate pass over the data."""
    return df.agg(total_bytes(df)).first()[0]


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    size_bytes: float,
    how: str = "inner",
    costly_rows: bool = False,
) -> DataFrame:
    """Join ``df`` with ``lookup_df``, whose size is at most ``size_bytes``.

    Within the broadcast threshold, ``lookup_df`` is broadcast to avoid shuffling ``df``. Otherwise this
    uses :func:`salted_join`, which scans ``df`` twice. Set ``costly_rows`` to compute ``df`` only once
    and leave skew handling to AQE.
    """
    if fits_broadcast(df.sparkSession, size_bytes):
        return df.join(broadcast(lookup_df), join_key, how)
    if not costly_rows:
        return salted_join(df, lookup_df.hint("merge"), join_key, how)
    # AQE splits a hot key only if the join itself shuffles both sides, and Spark skips the shuffle for a table
    # that was just aggregated by the join key. Repartitioning by a hash of the key discards that partitioning.
    return df.join(
        lookup_df.repartition(xxhash64(join_key)).hint("merge"), join_key, how
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join with hot keys salted across tasks, replicating the matching ``lookup_df`` rows for each salt.

    ``how`` may be any join type that does not preserve unmatched rows of ``lookup_df``.
    """
    hot_keys = _salts_per_hot_key(df, join_key)
    if not hot_keys:
        return df.join(lookup_df, join_key, how)
    salt_count = coalesce(
        *(
            when(col(join_key).eqNullSafe(value), count)
            for value, count in hot_keys.items()
        ),
        lit(1),
    )
    # Hash the partition id too, to spread duplicate rows. This is retry-safe: a retried task has the same id and rows.
    salt = hash_bucket(salt_count, struct("*", spark_partition_id()))
    joined = df.withColumn("_salt", salt).join(
        lookup_df.withColumn("_salt", explode_buckets(salt_count)),
        [join_key, "_salt"],
        how,
    )
    return joined.drop("_salt")


def _salts_per_hot_key(df: DataFrame, join_key: str) -> dict[Any, int]:
    """Return the salt count for each key that would overload a task, using a fixed-size frequent-items sketch."""
    top_keys = call_function("approx_top_k", col(join_key), lit(_MAX_HOT_KEYS))
    key_counts, total_rows = df.agg(top_keys, F.count("*")).first()
    partition_count = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_salt = max(
        total_rows // (partition_count * _SALTS_PER_TASK), LEAST_ROWS_PER_SALT
    )
    return {
        value: chunk_count(count, rows_per_salt)
        for value, count in key_counts
        if count > rows_per_salt
    }
