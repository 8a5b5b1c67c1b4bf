"""Streaming jobs that aggregate click totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, call_function, col, count, inline, lit

from marquee.analytics.catalog import with_movie_details
from marquee.analytics.clicks import count_clicks_by_movie, filter_complete_clicks
from marquee.analytics.dashboard import LIST_LENGTH, most_clicked_first
from marquee.functions.times import utc_day, utc_hour
from marquee.operators.joins import NARROW_ROW_BYTES, fits_broadcast
from marquee.operators.key_ranges import covering_ranges
from marquee.operators.ranking import top_k
from marquee.sinks.journal import BatchMark
from marquee.sinks.popularity import TotalsTable
from marquee.sinks.versioned import aggregate_by_key
from marquee.streaming.base import AggregatingJob, BatchWritingJob, delivery_number
from marquee.workspace import cached


class RunningTotalsJob(AggregatingJob):
    """Counts clicks per movie with a stateful aggregation that keeps one state row per movie."""

    schema = "movie_id bigint, total_click bigint, last_click timestamp"
    keys = ("movie_id",)

    def plan(self, stream: DataFrame) -> DataFrame:
        return count_clicks_by_movie(stream).withColumnRenamed(
            "click_count", "total_click"
        )


class CategoryHoursJob(BatchWritingJob):
    """Counts clicks per UTC hour and category. Late clicks always update their hour's count.

    Each batch is pre-aggregated by movie before the catalog join. Joining the raw stream would cause skew,
    sending all clicks for the hottest movie to one task once the catalog is too large to broadcast.
    """

    def __init__(self, spark: SparkSession, folder: str, movies: DataFrame) -> None:
        super().__init__(spark, folder)
        schema = "hour_start timestamp, category string, click_count bigint"
        self.output = self.table(
            "output",
            schema,
            aggregate_by_key("hour_start", "category", click_count=F.sum),
        )
        self._movies = movies

    def write_batch(self, batch: DataFrame, marker: BatchMark) -> None:
        movie_counts = (
            filter_complete_clicks(batch)
            .groupBy("movie_id", utc_hour("event_time").alias("hour_start"))
            .count()
        )
        by_category = with_movie_details(
            movie_counts, self._movies, "category"
        ).groupBy("hour_start", "category")
        self.output.add(by_category.agg(F.sum("count").alias("click_count")), marker)

    def result(self) -> DataFrame:
        return self.output.read()


class HeavyHittersJob(AggregatingJob):
    """Finds movies with roughly 1% or more of a day's clicks, using one frequent-items sketch per day.

    With 6,000 counters, the error is at most 0.05% of the day's clicks regardless of arrival order.
    A 0.9% threshold therefore includes every movie with at least 1% and excludes any below 0.8%.
    """

    schema = "click_day date, leaders array<struct<item: bigint, count: bigint>>, day_clicks bigint"
    keys = ("click_day",)

    COUNTERS = 6_000
    REPORTED_SHARE = 0.009
    # At most this many movies can each have a 0.8% share.
    MOST_LEADERS = 125

    def plan(self, stream: DataFrame) -> DataFrame:
        top_movies = call_function(
            "approx_top_k", col("movie_id"), lit(self.MOST_LEADERS), lit(self.COUNTERS)
        )
        by_day = filter_complete_clicks(stream).groupBy(
            utc_day("event_time").alias("click_day")
        )
        return by_day.agg(top_movies.alias("leaders"), count("*").alias("day_clicks"))

    def result(self) -> DataFrame:
        top_movies = inline("leaders").alias("movie_id", "click_estimate")
        estimates = super().result().select("click_day", top_movies, "day_clicks")
        return estimates.filter(
            col("click_estimate") >= col("day_clicks") * self.REPORTED_SHARE
        )


class DistinctClickTotalsJob(BatchWritingJob):
    """Maintains deduplicated click totals, no matter how often or how late a click is redelivered.

    Click IDs must be retained indefinitely, which is too much for Spark's state store, so they are stored in a
    table sorted by ID. IDs increase over time, and each batch scans only the ranges that cover its own IDs:
    a click redelivered months later adds a single-ID range rather than all the months in between.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.seen = self.table(
            "seen",
            "click_id bigint, movie_id bigint",
            layout=lambda df: df.sortWithinPartitions("click_id"),
        )
        self.totals = self.table(
            "totals",
            "movie_id bigint, total_click bigint",
            aggregate_by_key("movie_id", total_click=F.sum),
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        return stream.filter(col("movie_id").isNotNull()).select("click_id", "movie_id")

    def write_batch(self, batch: DataFrame, marker: BatchMark) -> None:
        with cached(
            batch.distinct().join(self.seen_near(batch), batch.columns, "left_anti")
        ) as new_clicks:
            # The anti join reads the seen table, so that table must be written last.
            self.totals.add(
                new_clicks.groupBy("movie_id").agg(count("*").alias("total_click")),
                marker,
            )
            self.seen.add(new_clicks, marker)

    def seen_near(self, batch: DataFrame) -> DataFrame:
        """Return seen clicks that ``batch`` may duplicate, semi-joined to its IDs if those can be broadcast."""
        range_filter, click_count = covering_ranges(batch, "click_id")
        candidates = self.seen.read().filter(range_filter)
        if fits_broadcast(self.spark, click_count * NARROW_ROW_BYTES):
            return candidates.join(
                broadcast(batch.select("click_id")), "click_id", "left_semi"
            )
        return candidates

    def result(self) -> DataFrame:
        return self.totals.read()


class IncrementLedgerJob(BatchWritingJob):
    """Records each batch's increment per movie, so that any total can be traced back to its batches."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.ledger = self.table(
            "ledger", "batch_id bigint, batch_no int, movie_id bigint, added bigint"
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        return stream.filter(col("movie_id").isNotNull()).select(
            delivery_number(stream), "movie_id"
        )

    def write_batch(self, batch: DataFrame, marker: BatchMark) -> None:
        counts = batch.groupBy("batch_no", "movie_id").count()
        self.ledger.add(
            counts.withColumns(
                {"batch_id": lit(marker.batch_id), "added": col("count")}
            ),
            marker,
        )

    def result(self) -> DataFrame:
        """Return the ledger with each movie's running total after each batch."""
        running_total = F.sum("added").over(
            Window.partitionBy("movie_id").orderBy("batch_id", "batch_no")
        )
        return (
            self.ledger.read().withColumn("total_click", running_total).drop("batch_id")
        )


class LeaderboardHistoryJob(BatchWritingJob):
    """Appends a snapshot of the ``k`` most clicked movies to a history table after every batch."""

    def __init__(self, spark: SparkSession, folder: str, k: int = LIST_LENGTH) -> None:
        super().__init__(spark, folder)
        schema = "batch_id bigint, batch_no int, rank_no int, movie_id bigint, total_click bigint"
        self.totals = self.maintained(TotalsTable(spark, f"{folder}/totals"))
        self.history = self.table("history", schema)
        self._k = k

    def plan(self, stream: DataFrame) -> DataFrame:
        return stream.select("movie_id", "event_time", delivery_number(stream))

    def write_batch(self, batch: DataFrame, marker: BatchMark) -> None:
        batch_no = self.totals.add_batch(batch, marker)["batch_no"]
        top_movies = top_k(self.totals.read(), most_clicked_first(), self._k)
        self.history.add(
            top_movies.withColumns(
                {"batch_id": lit(marker.batch_id), "batch_no": lit(batch_no)}
            ),
            marker,
        )

    def result(self) -> DataFrame:
        """Return all snapshots with each movie's rank in the previous snapshot (null for new entries)."""
        snapshots = self.history.read()
        previous = snapshots.select(col("batch_id") + 1, "movie_id", "rank_no")
        joined = snapshots.join(
            previous.toDF("batch_id", "movie_id", "previous_rank"),
            ["batch_id", "movie_id"],
            "left",
        )
        return joined.select(
            "batch_no", "rank_no", "movie_id", "total_click", "previous_rank"
        )
