"""Streaming jobs that join their input to static lookup tables.

The static side is materialized once into a :class:`KeyedTable` when the job is created. The join runs per
micro-batch, because the required keys and the skewed keys are only known once a batch arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    when,
)

from marquee.analytics.clicks import filter_complete_clicks
from marquee.functions.times import SECONDS_PER_HOUR, period_index
from marquee.models.factors import RECOMMENDATIONS_PER_USER
from marquee.operators.joins import NARROW_ROW_BYTES, total_bytes
from marquee.operators.keyed_table import KeyedTable
from marquee.operators.ranking import number_rows, top_k_per_group
from marquee.session import run_concurrently
from marquee.sinks.journal import BatchMark
from marquee.sinks.reco_store import newest_run_per_user
from marquee.streaming.base import BatchWritingJob
from marquee.workspace import materialize_with_count, materialize_with_metrics

ANSWER_SCHEMA = "request_id bigint, movie_id string, origin string"


class RecoServingJob(BatchWritingJob):
    """Serves the user's latest recommendations for each request, falling back to the previous hour's top movies."""

    def __init__(
        self, spark: SparkSession, folder: str, recos: DataFrame, clicks: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.output = self.table("output", ANSWER_SCHEMA)
        self._newest, self._hottest = run_concurrently(
            spark, [lambda: _newest(recos), lambda: _top_movies_per_hour(clicks)]
        )

    def write_batch(self, batch_df: DataFrame, mark: BatchMark) -> None:
        previous_hour = (period_index("requested_at", SECONDS_PER_HOUR) - 1).alias(
            "hour"
        )
        requests = batch_df.select("request_id", "user_id", previous_hour)
        for lookup_table in (self._hottest, self._newest):
            requests = lookup_table.joined_to(requests, "left")
        has_stored_reco = col("movie_id").isNotNull()
        responses = requests.select(
            "request_id",
            explode(
                when(has_stored_reco, array("movie_id")).otherwise(col("hot_movies"))
            ).alias("movie_id"),
            when(has_stored_reco, "stored").otherwise("hot").alias("origin"),
        )
        self.output.add(responses, mark)

    def result(self) -> DataFrame:
        return self.output.read()


class PositionLookupJob(BatchWritingJob):
    """Joins each streamed row to the log line whose zero-based index is ``click_id`` modulo the line count."""

    def __init__(self, spark: SparkSession, folder: str, click_log: DataFrame) -> None:
        super().__init__(spark, folder)
        self.output = self.table(
            "output",
            "click_id bigint, line_id bigint, movie_str string, time_str string",
        )
        lines = number_rows(
            click_log.select("line_id", "movie_str", "time_str"),
            ["line_id"],
            "position",
        )
        self._line_count, size_bytes = lines.agg(count("*"), total_bytes(lines)).first()
        self._lines = KeyedTable(lines, "position", size_bytes)

    def write_batch(self, batch_df: DataFrame, mark: BatchMark) -> None:
        position = pmod("click_id", lit(max(self._line_count, 1))) + 1
        positions_df = batch_df.select("click_id", position.alias("position"))
        self.output.add(self._lines.joined_to(positions_df), mark)

    def result(self) -> DataFrame:
        return self.output.read()


def _newest(recos: DataFrame) -> KeyedTable:
    latest_recos_df = (
        newest_run_per_user(recos).select("user_id", "movie_id").distinct()
    )
    lookup_df, metrics = materialize_with_metrics(
        latest_recos_df, "newest-recos", size_bytes=total_bytes(latest_recos_df)
    )
    return KeyedTable(lookup_df, "user_id", **metrics)


def _top_movies_per_hour(clicks: DataFrame) -> KeyedTable:
    hour = period_index("event_time", SECONDS_PER_HOUR).alias("hour")
    counts_df = filter_complete_clicks(clicks).groupBy(hour, "movie_id").count()
    top_movies_df = top_k_per_group(
        counts_df, ["hour"], [desc("count"), "movie_id"], RECOMMENDATIONS_PER_USER
    )
    hourly_lists_df = top_movies_df.groupBy("hour").agg(
        collect_list(col("movie_id").cast("string")).alias("hot_movies")
    )
    lookup_df, hour_count = materialize_with_count(hourly_lists_df, "hourly-hottest")
    return KeyedTable(
        lookup_df,
        "hour",
        hour_count * (1 + RECOMMENDATIONS_PER_USER) * NARROW_ROW_BYTES,
    )
