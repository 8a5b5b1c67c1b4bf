"""Attribute each rating of a recommended movie to the recommendation request that preceded it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    explode,
    lit,
    sequence,
    struct,
    try_multiply,
    unix_micros,
)

from marquee.functions.parsing import canonical_id
from marquee.functions.times import MICROS_PER_SECOND, SECONDS_PER_HOUR
from marquee.operators.joins import NARROW_ROW_BYTES
from marquee.operators.keyed_table import KeyedTable
from marquee.sinks.journal import BatchMark
from marquee.sinks.versioned import upsert_by_key
from marquee.sources.csv_lines import filter_valid_lines, parse_rating_lines
from marquee.streaming.base import BatchWritingJob
from marquee.workspace import materialize_with_count, materialize_with_metrics

ATTRIBUTION_WINDOW_HOURS = 24

MATCH_SCHEMA = "line_id bigint, request_id bigint, user_id bigint, movie_id bigint, rating double, delay_micros bigint"
_REQUEST_SCHEMA = "user_id bigint, micros bigint, request_id bigint"
_RATING_SCHEMA = "user_id bigint, micros bigint, line_id bigint, movie_id bigint, rating double, stored_micros bigint"

_MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND
# No valid timestamp is past the year 10000, and much larger values would overflow as microseconds.
_MAX_EPOCH_SECONDS = 10**12


def union_input_streams(requests: DataFrame, rating_lines: DataFrame) -> DataFrame:
    """Union requests and ratings into the input of :class:`ConversionsJob`, so that one checkpoint covers both."""
    requests_df = requests.select(
        canonical_id(col("user_id")), unix_micros("requested_at"), "request_id"
    )
    requests_df = requests_df.toDF("user_id", "micros", "request_id").dropna()
    ratings_df = filter_valid_lines(parse_rating_lines(rating_lines)).filter(
        col("rated_at") <= _MAX_EPOCH_SECONDS
    )
    micros = try_multiply("rated_at", lit(MICROS_PER_SECOND)).alias("micros")
    return requests_df.unionByName(
        ratings_df.select("user_id", micros, "line_id", "movie_id", "rating"),
        allowMissingColumns=True,
    )


class ConversionsJob(BatchWritingJob):
    """Matches a rating to the user's latest request in the preceding ``hours``, if the movie was recommended by then.

    Either side can arrive arbitrarily late, so watermarks cannot be used. Both are stored in time-sorted tables, and
    each batch reads only the time range it can affect. A late request replaces a rating's match if it is more recent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        recos: DataFrame,
        hours: int = ATTRIBUTION_WINDOW_HOURS,
    ) -> None:
        super().__init__(spark, folder)
        self.matches = self.table("matches", MATCH_SCHEMA, upsert_by_key("line_id"))
        self.requests = self.table(
            "requests", _REQUEST_SCHEMA, layout=_sort_partitions_by_time
        )
        self.ratings = self.table(
            "ratings", _RATING_SCHEMA, layout=_sort_partitions_by_time
        )
        self._hours = hours
        pairs_df = recos.select(
            _user_movie_key(*map(canonical_id, (col("user_id"), col("movie_id")))),
            "written_at",
        ).dropna()
        first_stored_df = pairs_df.groupBy("pair").agg(
            unix_micros(F.min("written_at")).alias("stored_micros")
        )
        lookup_df, row_count = materialize_with_count(first_stored_df, "stored-pairs")
        self._stored = KeyedTable(lookup_df, "pair", 2 * row_count * NARROW_ROW_BYTES)

    def write_batch(self, batch_df: DataFrame, mark: BatchMark) -> None:
        window_micros = self._hours * _MICROS_PER_HOUR
        rating_lines = batch_df.filter("line_id IS NOT NULL").withColumn(
            "pair", _user_movie_key(col("user_id"), col("movie_id"))
        )
        ratings, _ = _materialize_with_time_range(
            self._stored.joined_to(rating_lines).drop("pair", "request_id")
        )
        requests, request_range = _materialize_with_time_range(
            batch_df.filter("line_id IS NULL").select("user_id", "micros", "request_id")
        )
        requesting_users = requests.select("user_id").distinct()
        existing_ratings = _filter_by_time_range(
            self.ratings.read(), request_range, after=window_micros
        ).join(requesting_users, "user_id", "left_semi")
        affected_ratings, rating_range = _materialize_with_time_range(
            _union_new_and_old(ratings, existing_ratings)
        )
        candidate_requests = _union_new_and_old(
            requests,
            _filter_by_time_range(
                self.requests.read(), rating_range, before=window_micros
            ),
        )
        # Changes are detected against the requests and ratings tables, so those must be written last.
        self.matches.add(
            self._changed_matches(affected_ratings, candidate_requests), mark
        )
        self.requests.add(requests, mark)
        self.ratings.add(ratings, mark)

    def result(self) -> DataFrame:
        return self.matches.read()

    def _changed_matches(self, ratings: DataFrame, requests: DataFrame) -> DataFrame:
        """Return the matches that involve a new rating or a new request.

        Only the latest request is checked: if it is outside the attribution window or predates the stored
        recommendation, the same holds for all earlier requests.
        """
        request = col("request")
        delay = col("micros") - col("request.micros")
        return (
            _with_latest_request(ratings, requests, self._hours)
            .filter(
                (delay <= self._hours * _MICROS_PER_HOUR)
                & (col("stored_micros") <= request["micros"])
            )
            .filter(col("is_new") | request["is_new"])
            .withColumns({"request_id": request["request_id"], "delay_micros": delay})
        )


def _with_latest_request(
    ratings: DataFrame, requests: DataFrame, hours: int
) -> DataFrame:
    """As-of join ratings to requests, bucketed by user and hour to avoid skew and quadratic joins for busy users.

    A window function covers requests in the rating's own hour; for each earlier hour, only the last request is joined.
    """
    hour = call_function("div", col("micros"), lit(_MICROS_PER_HOUR)).alias("hour")
    bucketed_requests = requests.select(
        "user_id",
        hour,
        "micros",
        struct("micros", "request_id", "is_new").alias("request"),
    )
    latest_request = F.max("request").over(
        Window.partitionBy("user_id", "hour").orderBy("micros")
    )
    events_df = ratings.select("*", hour).unionByName(
        bucketed_requests, allowMissingColumns=True
    )
    same_hour_df = events_df.withColumn("request", latest_request).filter(
        "line_id IS NOT NULL"
    )

    latest_per_hour_df = bucketed_requests.groupBy("user_id", "hour").agg(
        F.max("request").alias("request")
    )
    lookback_df = ratings.select(
        "line_id", "user_id", explode(sequence(hour - hours, hour - 1)).alias("hour")
    )
    prior_hours_df = (
        lookback_df.join(latest_per_hour_df, ["user_id", "hour"])
        .groupBy("line_id")
        .agg(F.max("request").alias("before"))
    )
    return same_hour_df.join(prior_hours_df, "line_id", "left").withColumn(
        "request", coalesce("request", "before")
    )


def _user_movie_key(user_id: Column, movie_id: Column) -> Column:
    return concat(user_id.cast("string"), lit(" "), movie_id.cast("string")).alias(
        "pair"
    )


def _union_new_and_old(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    return new_df.withColumn("is_new", lit(True)).unionByName(
        old_df.withColumn("is_new", lit(False))
    )


def _materialize_with_time_range(
    rows: DataFrame,
) -> tuple[DataFrame, dict[str, int | None]]:
    return materialize_with_metrics(
        rows, "arrivals", first=F.min("micros"), last=F.max("micros")
    )


def _filter_by_time_range(
    rows: DataFrame, time_range: dict[str, int | None], before: int = 0, after: int = 0
) -> DataFrame:
    min_micros, max_micros = (
        lit(time_range[bound]).cast("bigint") for bound in ("first", "last")
    )
    return rows.filter(col("micros").between(min_micros - before, max_micros + after))


def _sort_partitions_by_time(rows: DataFrame) -> DataFrame:
    return rows.sortWithinPartitions("micros")
