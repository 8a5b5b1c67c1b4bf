"""Measure late-arriving clicks to estimate how many a given watermark delay would drop."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    unix_micros,
)

from marquee.analytics.clicks import filter_complete_clicks
from marquee.functions.times import MICROS_PER_SECOND
from marquee.operators.joins import NARROW_ROW_BYTES, lookup
from marquee.workspace import materialize_with_count

# Watermark delays to evaluate, from ten seconds to two days.
CANDIDATE_DELAY_SECONDS = (10, 60, 600, 3_600, 21_600, 86_400, 172_800)


def count_late_clicks_by_delay(
    clicks: DataFrame, delays: Sequence[int] = CANDIDATE_DELAY_SECONDS
) -> DataFrame:
    """Count late clicks per batch and watermark delay.

    A click is late if it lags the maximum event time of all earlier batches by more than the delay.
    """
    event_times = filter_complete_clicks(clicks).select(
        "batch_no", unix_micros("event_time").alias("micros")
    )
    max_times = event_times.groupBy("batch_no").agg(F.max("micros").alias("newest"))
    # This unpartitioned window only processes one row per batch.
    prior_max = F.max("newest").over(
        Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_maxes, batch_count = materialize_with_count(
        max_times.select("batch_no", prior_max.alias("front")), "fronts"
    )
    lag_micros = col("front") - col("micros")
    late_counts = array(
        *(count_if(lag_micros > delay * MICROS_PER_SECOND) for delay in delays)
    )
    return (
        lookup(event_times, prior_maxes, "batch_no", batch_count * NARROW_ROW_BYTES)
        .groupBy("batch_no")
        .agg(
            count("*").alias("click_count"),
            map_from_arrays(lit(list(delays)), late_counts).alias("late"),
        )
        .select(
            "batch_no",
            explode("late").alias("delay_seconds", "late_clicks"),
            "click_count",
        )
        .withColumn("late_share", col("late_clicks") / col("click_count"))
    )
