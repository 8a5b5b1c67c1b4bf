"""Event-time windows over the click stream, with three late-data policies: count, drop or route to a side output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnull,
    lag,
    lit,
    make_dt_interval,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from marquee.analytics.clicks import (
    HOT_WINDOW,
    WINDOW_COUNT_SCHEMA,
    SlidingWindow,
    filter_complete_clicks,
    count_clicks_by_window,
    format_window_bounds,
)
from marquee.functions.times import MICROS_PER_SECOND, SECONDS_PER_DAY, period_index
from marquee.sinks.journal import BatchMark
from marquee.sinks.versioned import aggregate_by_key
from marquee.streaming.base import BatchWritingJob, StreamJob, delivery_number

# How far a click may lag behind the maximum event time before it is considered late.
ALLOWED_DELAY_SECONDS = 10

# Large enough to cover timestamps back to before year 1.
_SECONDS_BEFORE_EPOCH = 2_000 * 365 * SECONDS_PER_DAY


class CorrectedWindowsJob(BatchWritingJob):
    """Counts clicks per movie and window, including all late clicks.

    Windows never close, so Spark's state store would grow into a second copy of the output. Each batch's
    counts are merged directly into the table instead.
    """

    def __init__(
        self, spark: SparkSession, folder: str, window: SlidingWindow = HOT_WINDOW
    ) -> None:
        super().__init__(spark, folder)
        merge = aggregate_by_key(
            "movie_id", "window_start", "window_end", click_count=F.sum
        )
        self.output = self.table("output", WINDOW_COUNT_SCHEMA, merge)
        self._window = window

    def write_batch(self, batch: DataFrame, marker: BatchMark) -> None:
        self.output.add(count_clicks_by_window(batch, self._window), marker)

    def result(self) -> DataFrame:
        return format_window_bounds(self.output.read())


class ClosedWindowsJob(StreamJob):
    """Appends each window's counts once, when the watermark passes its end, and then evicts its state.

    No-data micro-batches are disabled, so windows close only at the end of an input batch. Otherwise,
    which late clicks are counted would depend on trigger timing rather than on the data.
    """

    settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window: SlidingWindow = HOT_WINDOW,
        delay_seconds: int = ALLOWED_DELAY_SECONDS,
    ) -> None:
        super().__init__(spark, folder)
        self._window = window
        self._delay_seconds = delay_seconds

    def plan(self, stream: DataFrame) -> DataFrame:
        # Spark's initial watermark is the epoch. Shift all clicks past it, by whole slides, so that it drops nothing.
        slide = self._window.slide_seconds
        shift_micros = _SECONDS_BEFORE_EPOCH // slide * slide * MICROS_PER_SECOND
        shifted = filter_complete_clicks(stream).withColumn(
            "event_time", timestamp_micros(unix_micros("event_time") + shift_micros)
        )
        counts = count_clicks_by_window(
            shifted.withWatermark("event_time", f"{self._delay_seconds} seconds"),
            self._window,
        )
        bounds = ("window_start", "window_end")
        return counts.withColumns(
            {
                bound: timestamp_micros(unix_micros(bound) - shift_micros)
                for bound in bounds
            }
        )

    def attach_sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        # The metadata log of Spark's built-in Parquet sink commits each batch exactly once.
        return writer.format("parquet").option("path", f"{self.folder}/output")

    def result(self) -> DataFrame:
        return format_window_bounds(self._emitted())

    def corrections(self, clicks: DataFrame) -> DataFrame:
        """Return corrected counts for windows affected by late clicks, up to the latest emitted window.

        ``clicks`` is the archived stream. ``emitted_count`` is 0 if all of a movie's clicks arrived too late.
        """
        emitted = self._emitted()
        windowed = filter_complete_clicks(clicks).select(
            "movie_id", self._window.over("event_time")
        )
        closed = windowed.filter(
            col("window.end") <= emitted.agg(F.max("window_end")).scalar()
        )
        combined = closed.select("movie_id", "window.start", lit(1), lit(0)).union(
            emitted.select("movie_id", "window_start", lit(0), "click_count")
        )
        # Aggregating the union avoids the two sorts of a sort-merge join. The window end is derived from its start.
        sum_counts = aggregate_by_key(
            "movie_id", "window_start", click_count=F.sum, emitted_count=F.sum
        )
        counts = sum_counts(
            combined.toDF("movie_id", "window_start", "click_count", "emitted_count")
        )
        mismatched = counts.filter(
            (col("click_count") > 0) & (col("click_count") != col("emitted_count"))
        )
        window_end = timestamp_micros(
            unix_micros("window_start")
            + self._window.length_seconds * MICROS_PER_SECOND
        )
        return format_window_bounds(
            mismatched.select(
                "movie_id",
                "window_start",
                window_end.alias("window_end"),
                "click_count",
                "emitted_count",
            )
        )

    def _emitted(self) -> DataFrame:
        return self.spark.read.schema(WINDOW_COUNT_SCHEMA).parquet(
            f"{self.folder}/output"
        )


class LateClicksJob(BatchWritingJob):
    """Routes clicks to a side output when they lag the high-water mark by more than the allowed delay.

    The high-water mark is the maximum event time of all earlier batches. It is committed together with
    each batch's rows, so the two stay consistent after a restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        delay_seconds: int = ALLOWED_DELAY_SECONDS,
    ) -> None:
        super().__init__(spark, folder)
        schema = "click_id bigint, movie_id bigint, event_time timestamp, batch_no int, behind_micros bigint"
        self.output = self.table("output", schema)
        self._delay_micros = delay_seconds * MICROS_PER_SECOND

    def plan(self, stream: DataFrame) -> DataFrame:
        return filter_complete_clicks(stream).select(
            "click_id", "movie_id", "event_time", delivery_number(stream)
        )

    def write_batch(self, batch: DataFrame, marker: BatchMark) -> None:
        high_water_mark = lit(
            self.output.version().notes.get("front", {}).get("micros")
        ).cast("bigint")
        event_micros = unix_micros("event_time")
        next_high_water_mark = Observation()
        clicks = batch.observe(
            next_high_water_mark,
            greatest(F.max(event_micros), high_water_mark).alias("micros"),
        )
        # Until there is a high-water mark, fall back to the click's own event time, giving zero lag.
        clicks = clicks.withColumn(
            "behind_micros", coalesce(high_water_mark, event_micros) - event_micros
        )
        self.output.add(
            clicks.filter(col("behind_micros") > self._delay_micros),
            marker,
            front=next_high_water_mark,
        )

    def result(self) -> DataFrame:
        return self.output.read()


class ClickRunsJob(BatchWritingJob):
    """Detects bursts: runs of at least ``min_clicks`` clicks on a movie with gaps of at most ``gap_seconds``.

    Clicks in the same ``gap_seconds`` time slot always belong to one run, so each slot stores only its first
    click, last click and count. A late click just extends its slot's span, which may merge two runs.
    A session window would instead sort all clicks for the hottest movie in a single task.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_seconds: int = 10,
        min_clicks: int = 5,
    ) -> None:
        super().__init__(spark, folder)
        schema = "movie_id bigint, slot bigint, first_click timestamp, last_click timestamp, click_count bigint"
        self.slots = self.table(
            "slots", schema, lambda df: _merge_click_spans(df, ["movie_id", "slot"])
        )
        self._gap_seconds = gap_seconds
        self._gap = make_dt_interval(secs=lit(gap_seconds))
        self._min_clicks = min_clicks

    def write_batch(self, batch: DataFrame, marker: BatchMark) -> None:
        event_time = col("event_time")
        span_columns = {
            "first_click": event_time,
            "last_click": event_time,
            "click_count": lit(1),
        }
        clicks = filter_complete_clicks(batch).withColumns(
            {"slot": period_index(event_time, self._gap_seconds), **span_columns}
        )
        self.slots.add(_merge_click_spans(clicks, ["movie_id", "slot"]), marker)

    def result(self) -> DataFrame:
        """Return the bursts. Slots are merged within each day first; only runs near midnight are merged across days."""
        is_burst = col("click_count") >= self._min_clicks
        slots = self.slots.read().withColumn(
            "day", period_index("first_click", SECONDS_PER_DAY)
        )
        start_day, end_day = (
            period_index(padded_bound, SECONDS_PER_DAY)
            for padded_bound in (
                col("first_click") - self._gap,
                col("last_click") + self._gap,
            )
        )
        runs = self._joined(slots).withColumn(
            "day", when(start_day == end_day, col("day"))
        )
        return (
            self._joined(runs.filter(is_burst | isnull("day")))
            .filter(is_burst)
            .drop("day")
        )

    def _joined(self, spans: DataFrame) -> DataFrame:
        """Merge spans that are at most the gap apart, per movie and ``day``."""
        window_spec = Window.partitionBy("movie_id", "day").orderBy("first_click")
        starts_run = (
            col("first_click") > lag("last_click").over(window_spec) + self._gap
        )
        with_run_ids = spans.withColumn("starts", starts_run).withColumn(
            "run", count_if("starts").over(window_spec)
        )
        return _merge_click_spans(with_run_ids, ["movie_id", "day", "run"]).drop("run")


def _merge_click_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    return aggregate_by_key(
        *keys, first_click=F.min, last_click=F.max, click_count=F.sum
    )(spans)
