"""Click counts per movie and per sliding window, for both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod

from marquee.functions.times import utc_day, utc_text

# Maps each traffic bucket id to the number of clicks it receives out of every eight consecutive clicks.
BUCKET_WEIGHTS = {101: 4, 102: 2, 105: 2}

WINDOW_COUNT_SCHEMA = (
    "movie_id bigint, window_start timestamp, window_end timestamp, click_count bigint"
)


@dataclass(frozen=True)
class SlidingWindow:
    """Sliding window spec. Windows start every ``slide_seconds`` from the epoch and are end-exclusive."""

    length_seconds: int = 10
    slide_seconds: int = 5

    def over(self, time_col: Column | str) -> Column:
        """Return the ``window`` struct column to group by."""
        return F.window(
            time_col, f"{self.length_seconds} seconds", f"{self.slide_seconds} seconds"
        )


HOT_WINDOW = SlidingWindow()


def filter_complete_clicks(clicks: DataFrame) -> DataFrame:
    """Return clicks with a non-null ``movie_id`` and ``event_time``."""
    return clicks.filter(col("movie_id").isNotNull() & col("event_time").isNotNull())


def count_clicks_by_movie(clicks: DataFrame) -> DataFrame:
    """Return ``(movie_id, click_count, last_click)``. Clicks with a null ``event_time`` are still counted."""
    with_id = clicks.filter(col("movie_id").isNotNull())
    return with_id.groupBy("movie_id").agg(
        count("*").alias("click_count"), F.max("event_time").alias("last_click")
    )


def count_daily_clicks(clicks: DataFrame) -> DataFrame:
    """Count clicks per movie and UTC date, returning ``(movie_id, click_day, click_count)``."""
    by_day = filter_complete_clicks(clicks).groupBy(
        "movie_id", utc_day("event_time").alias("click_day")
    )
    return by_day.agg(count("*").alias("click_count"))


def count_clicks_by_window(
    clicks: DataFrame, window: SlidingWindow = HOT_WINDOW
) -> DataFrame:
    """Count clicks per movie and window as ``WINDOW_COUNT_SCHEMA``. A click counts in every window containing it."""
    windowed = filter_complete_clicks(clicks).select(
        "movie_id", window.over("event_time")
    )
    bounds = [
        col(f"window.{bound}").alias(f"window_{bound}") for bound in ("start", "end")
    ]
    click_count = count("*").alias("click_count")
    if clicks.isStreaming:
        # Watermarking requires the window struct as the grouping key. Batch uses timestamps, which hash faster.
        return (
            windowed.groupBy("movie_id", "window")
            .agg(click_count)
            .select("movie_id", *bounds, "click_count")
        )
    return windowed.groupBy("movie_id", *bounds).agg(click_count)


def format_window_bounds(df: DataFrame) -> DataFrame:
    """Format ``window_start`` and ``window_end`` as UTC strings."""
    return df.withColumns(
        {bound: utc_text(bound) for bound in ("window_start", "window_end")}
    )


def assign_buckets(
    clicks: DataFrame, weights: Mapping[int, int] = BUCKET_WEIGHTS
) -> DataFrame:
    """Assign buckets by weighted round-robin on ``click_id``, so a redelivered click gets the same bucket."""
    bucket_cycle = [bucket for bucket, weight in weights.items() for _ in range(weight)]
    bucket = lit(bucket_cycle)[pmod("click_id", lit(len(bucket_cycle))).cast("int")]
    return clicks.select("click_id", "event_time", bucket.alias("bucket_id"))
