"""Top-k, global row numbering and cumulative sums without a single-partition sort of the full table."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from marquee.functions.numeric import number_array
from marquee.workspace import materialize

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores the position within the partition in its low 33 bits.
_POSITION_MASK = (1 << 33) - 1


def top_k(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``rank_no``. Only each partition's local top ``k`` is shuffled."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("rank_no", row_number().over(Window.orderBy(*order_by)))
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank_no``.

    Spark optimizes this pattern into a limit before the shuffle, so even a skewed group shuffles at most
    ``k`` rows per map task.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= k)


def position_in_partition() -> Column:
    """Return the zero-based row index within the partition. Materialize it before relying on its value."""
    return monotonically_increasing_id().bitwiseAND(_POSITION_MASK)


def number_rows(
    df: DataFrame, order_by: SortOrder, output_col: str = "rank_no"
) -> DataFrame:
    """Number all rows from 1 by sorting range partitions in parallel and adding the preceding partitions' sizes."""
    position_cols = {
        "_range": spark_partition_id(),
        output_col: position_in_partition() + 1,
    }
    ranged = materialize(df.orderBy(*order_by).withColumns(position_cols), "ranges")
    return ranged.withColumn(
        output_col, col(output_col) + _preceding_ranges_sum(ranged, lit(1))
    ).drop("_range")


def running_sum(
    df: DataFrame,
    rank_col: str,
    value_col: str,
    output_col: str,
    rows_per_range: int = 1 << 20,
) -> DataFrame:
    """Add the cumulative sum of the integer column ``value_col``, ordered by the dense row number ``rank_col``."""
    ranged = df.withColumn("_range", floor(col(rank_col) / rows_per_range).cast("int"))
    local_sum = F.sum(value_col).over(Window.partitionBy("_range").orderBy(rank_col))
    return ranged.withColumn(
        output_col, local_sum + _preceding_ranges_sum(ranged, col(value_col))
    ).drop("_range")


def _preceding_ranges_sum(ranged: DataFrame, value: Column) -> Column:
    """Return the sum of ``value`` over all preceding ranges. Only one total per range is collected to the driver."""
    range_sums = dict(ranged.groupBy("_range").agg(F.sum(value)).collect())
    offsets = accumulate(
        (range_sums.get(index, 0) for index in range(max(range_sums, default=0))),
        initial=0,
    )
    return number_array(offsets, "bigint")[col("_range")]
