"""The click totals and hot list tables that back the popularity dashboard."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, expr

from marquee.analytics.clicks import (
    HOT_WINDOW,
    WINDOW_COUNT_SCHEMA,
    SlidingWindow,
    count_clicks_by_window,
)
from marquee.sinks.journal import BatchMark
from marquee.sinks.versioned import VersionedTable, aggregate_by_key
from marquee.sources.tables import SCHEMAS


class TotalsTable(VersionedTable):
    """All-time clicks per movie. ``update_time`` is the latest click's event time, so replays are deterministic."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        merge = aggregate_by_key("movie_id", total_click=F.sum, update_time=F.max)
        super().__init__(spark, path, SCHEMAS["stored_totals"], merge)

    def add_counts(
        self, counts: DataFrame, mark: BatchMark | None = None, **notes: Any
    ) -> int | None:
        """Upsert ``(movie_id, click_count, last_click)``, inserting new movies and incrementing existing totals."""
        renamed_df = counts.withColumnsRenamed(
            {"click_count": "total_click", "last_click": "update_time"}
        )
        return self.add(renamed_df, mark, **notes)

    def add_batch(self, clicks: DataFrame, mark: BatchMark) -> dict[str, Any]:
        """Add a micro-batch of ``(movie_id, event_time, batch_no)`` to the totals and return its metrics.

        The metrics are observed during the write and committed with the totals, so a retried batch
        returns the same metrics without being read again.
        """
        movie_counts_df = clicks.groupBy("movie_id").agg(
            count("*").alias("click_count"),
            count("event_time").alias("timed_count"),
            F.max("event_time").alias("last_click"),
            F.max("batch_no").alias("batch_no"),
        )
        observation = Observation()
        observed_df = movie_counts_df.observe(
            observation,
            expr("max(batch_no) AS batch_no"),
            expr("coalesce(sum(click_count), 0) AS input_rows"),
            expr(
                "coalesce(sum(if(movie_id IS NULL, click_count, 0)), 0) AS no_movie_rows"
            ),
            expr("coalesce(sum(click_count - timed_count), 0) AS no_time_rows"),
            expr("count(movie_id) AS totals_rows"),
            expr("max(unix_micros(last_click)) AS latest_micros"),
        )
        self.add_counts(
            observed_df.filter("movie_id IS NOT NULL"), mark, last_batch=observation
        )
        return self.version().notes["last_batch"]


class HotListTable(VersionedTable):
    """Click counts per movie and sliding window, for the latest batch only."""

    def __init__(
        self, spark: SparkSession, path: str, window: SlidingWindow = HOT_WINDOW
    ) -> None:
        super().__init__(spark, path, f"{WINDOW_COUNT_SCHEMA}, create_time timestamp")
        self._window = window

    def replace_from(self, clicks: DataFrame, mark: BatchMark | None = None) -> int:
        """Overwrite the table with windowed click counts and return the row count. An empty batch clears the table."""
        counts_df = count_clicks_by_window(clicks, self._window).withColumn(
            "create_time", current_timestamp()
        )
        rows_written = self.replace(counts_df, mark)
        return self.version().rows_written if rows_written is None else rows_written
