"""A static lookup table for micro-batch joins whose cost scales with the batch size rather than the table size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from marquee.operators.joins import fits_broadcast, lookup, total_bytes
from marquee.operators.sizing import chunk_count
from marquee.operators.tiling import hash_bucket
from marquee.workspace import materialize_with_metrics, create_scratch_dir

BYTES_PER_BUCKET = 1 << 20
# File systems limit the number of entries per directory. Beyond this cap, buckets grow in size instead.
_MAX_BUCKETS = 1 << 16


class KeyedTable:
    """A lookup table that is broadcast if small enough, and otherwise written once, partitioned by key hash.

    When partitioned, each batch reads only the buckets for its keys and filters to those keys before any shuffle.
    """

    def __init__(self, rows: DataFrame, key: str, size_bytes: int) -> None:
        spark = rows.sparkSession
        self._rows = rows
        self._key = key
        self._size_bytes = size_bytes
        self._bucket = None
        if not fits_broadcast(spark, size_bytes):
            self._bucket = hash_bucket(
                min(chunk_count(size_bytes, BYTES_PER_BUCKET), _MAX_BUCKETS), key
            )
            bucketed_df = rows.withColumn("bucket", self._bucket)
            path = create_scratch_dir(spark, f"by-{key}")
            bucketed_df.hint("rebalance", "bucket").write.parquet(
                path, "append", "bucket"
            )
            self._rows = spark.read.schema(bucketed_df.schema).parquet(path)

    def joined_to(self, batch_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``batch_df`` with the table."""
        if self._bucket is None:
            return lookup(batch_df, self._rows, self._key, self._size_bytes, how)
        matching_df = self.rows_for(batch_df)
        lookup_df, metrics = materialize_with_metrics(
            matching_df, "matching", size_bytes=total_bytes(matching_df)
        )
        return lookup(batch_df, lookup_df, self._key, metrics["size_bytes"], how)

    def rows_for(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows whose keys appear in ``batch_df``. Requires the table to be partitioned by key hash."""
        keys_df = batch_df.select(self._key).distinct()
        buckets, key_bytes = keys_df.agg(
            collect_set(self._bucket), total_bytes(keys_df)
        ).first()
        pruned_df = self._rows.filter(
            f"bucket IN ({', '.join(map(str, [-1, *buckets]))})"
        ).drop("bucket")
        return lookup(pruned_df, keys_df, self._key, key_bytes, "left_semi")
