"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    floor,
    get,
    lit,
    log2,
    make_valid_utf8,
    pmod,
    transform,
    xxhash64,
    zeroifnull,
)

from marquee.operators.joins import lookup, total_bytes
from marquee.session import get_unset_defaults, session_settings
from marquee.workspace import (
    materialize_with_metrics,
    create_scratch_dir,
    scratch_scope,
)

# Without this, shuffle files from a completed step remain until the next garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_HISTOGRAM_BINS_PER_DOUBLING = 64


def sanitise_text(column: str = "text") -> Column:
    """Replace nulls with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def row_key() -> Column:
    """Hash id and text into a join key, so a null or reused id cannot match another document's result."""
    return xxhash64("doc_id", "text")


def make_unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return get(transform(array(value), lambda bound: func(bound)), 0)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by content hash, so the result is independent of partitioning."""
    unit_hash = _hash_to_unit_interval(*df.columns)
    # Without this filter every task would send its own ``max_rows`` rows to the final sort.
    candidates = df.filter(unit_hash < 2 * max_rows / max(df.count(), 1))
    return candidates.orderBy(unit_hash).limit(max_rows)


def top_k_by_count(df: DataFrame, key: str, count_col: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by positive ``count_col`` in descending order, breaking ties by a hash of ``key``.

    A histogram of the counts determines a cutoff first. A plain limit would send ``k`` rows per task to a single task.
    """
    score = col(count_col) + _hash_to_unit_interval(key)
    score_bin = floor(_HISTOGRAM_BINS_PER_DOUBLING * log2(score))
    histogram = sorted(df.groupBy(score_bin).count().collect(), reverse=True)
    cumulative_counts = zip(histogram, accumulate(size for _, size in histogram))
    cutoff = next((bin_id for (bin_id, _), total in cumulative_counts if total >= k), 0)
    return df.filter(score_bin >= cutoff).orderBy(score.desc(), key).limit(k)


def adaptive_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    costly_rows: bool = False,
) -> DataFrame:
    """Materialize and measure ``table``, then join it: broadcast it if small, otherwise split the skewed keys."""
    element_counts = (
        F.sum(array_size(name))
        for name, dtype in table.dtypes
        if dtype.startswith("array")
    )
    size_bytes = sum(
        (8 * zeroifnull(count) for count in element_counts), total_bytes(table)
    )
    table, metrics = materialize_with_metrics(table, key, size=size_bytes)
    return lookup(df, table, key, metrics["size"], how, costly_rows)


def drop_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop documents whose :func:`row_key` appears in the single-column DataFrame ``keys``."""
    key = make_unique_column_name(docs, "row_key")
    keyed = docs.withColumn(key, row_key())
    return adaptive_join(
        keyed, keys.toDF(key).distinct(), key, "left_anti", costly_rows=True
    ).drop(key)


def settled(
    spark: SparkSession, label: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` in the shared workspace and clean up intermediate tables and shuffles."""
    output_dir = create_scratch_dir(spark, label)
    with scratch_scope(), session_settings(
        spark, get_unset_defaults(spark, _SHUFFLE_CLEANUP_CONF)
    ):
        result = build()
        result.write.mode("append").parquet(output_dir)
    return spark.read.schema(result.schema).parquet(output_dir)


def _hash_to_unit_interval(*columns: str) -> Column:
    return pmod(xxhash64(*columns), lit(1 << 53)) / (1 << 53)
