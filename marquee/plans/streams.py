"""Queries that run a streaming job over a full table and return its output.

If the result depends on micro-batch boundaries, the table is replayed one input batch at a time.
Otherwise it is streamed directly from its source path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from marquee.analytics import dashboard
from marquee.analytics.clicks import HOT_WINDOW, count_clicks_by_movie
from marquee.plans.clicks import SLIDING_COUNTS_SQL
from marquee.plans.sql_fragments import (
    CATALOG,
    HIGH_WATER_MARKS,
    LATEST_RATINGS,
    PARSED_LOG,
    PARSED_RATINGS,
    TIMED_CLICKS,
    updated_totals_sql,
    sliding_windows_sql,
)
from marquee.sinks.database import DashboardDatabase
from marquee.sinks.jdbc import Database
from marquee.sources.tables import read_table, read_tables, stream_table
from marquee.streaming import conversions, hot_movies, ratings, serving, totals, windows
from marquee.streaming.base import StreamJob
from marquee.streaming.recovery import replay_with_injected_failure
from marquee.workspace import create_scratch_dir

_HOT_LIST_AND_TOTALS_SQL = """
SELECT 'rank' AS target, movie_id, window_start, window_end, count(*) AS click_count
FROM windows WHERE batch_no = (SELECT max(batch_no) FROM {table}) GROUP BY ALL
UNION ALL SELECT 'total', movie_id, NULL, NULL, total_click FROM totals"""


def hot_movies_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest batch's hot list and the all-time totals from the click stream."""
    job = hot_movies.HotMoviesJob(spark, create_scratch_dir(spark, "hot-movies"))
    job.totals.start_from(read_table(spark, data_dir, "stored_totals"))
    return _run_replay(job, _clicks(spark, data_dir))


HOT_MOVIES_STREAM_JOB_SQL = f"""
WITH {sliding_windows_sql("click_stream")}, {updated_totals_sql("click_stream")}
{_HOT_LIST_AND_TOTALS_SQL.format(table="click_stream")}"""


def click_log_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the hot list and the all-time totals from text click logs."""
    job = hot_movies.ClickLogJob(spark, create_scratch_dir(spark, "click-log"))
    job.totals.start_from(read_table(spark, data_dir, "stored_totals"))
    return _run_replay(job, read_table(spark, data_dir, "click_log").drop("line_id"))


CLICK_LOG_STREAM_JOB_SQL = f"""
WITH {PARSED_LOG}, {sliding_windows_sql("parsed_log")}, {updated_totals_sql("parsed_log")}
{_HOT_LIST_AND_TOTALS_SQL.format(table="click_log")}"""


def stream_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hot-list job's per-batch metrics: input, invalid and output row counts."""
    job = hot_movies.HotMoviesJob(spark, create_scratch_dir(spark, "hot-movies"))
    job.replay(_clicks(spark, data_dir))
    return job.progress().drop("batch_id")


STREAM_BATCH_METRICS_SQL = f"""
WITH {sliding_windows_sql("click_stream")}
SELECT batch_no, count(*) AS input_rows, count(*) - count(movie_id) AS no_movie_rows,
       count(*) - count(event_time) AS no_time_rows, count(DISTINCT movie_id) AS totals_rows,
       (SELECT count(DISTINCT (movie_id, start_micros)) FROM windows w WHERE w.batch_no = c.batch_no) AS rank_rows,
       make_timestamp(epoch_us(max(event_time))) AS latest_event
FROM click_stream c GROUP BY batch_no"""


def totals_database_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync click totals to an embedded relational database and read them back."""
    database = DashboardDatabase(Database.embedded(spark))
    job = hot_movies.DatabaseSyncJob(
        spark, create_scratch_dir(spark, "database-sync"), database
    )
    database.start_from(read_table(spark, data_dir, "stored_totals"))
    return _run_replay(job, _clicks(spark, data_dir))


TOTALS_DATABASE_SYNC_SQL = f"WITH {updated_totals_sql('click_stream')} SELECT movie_id, total_click FROM totals"


def hot_list_database_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the hot list and click totals to an embedded database and read both rankings back."""
    database = DashboardDatabase(Database.embedded(spark))
    clicks = _clicks(spark, data_dir)
    job = hot_movies.DatabaseSyncJob(
        spark, create_scratch_dir(spark, "database-sync"), database, HOT_WINDOW
    )
    database.start_from(read_table(spark, data_dir, "stored_totals"))
    job.replay(clicks)
    top_windows = dashboard.busiest_windows(database.hot_list()).drop("create_time")
    # Clicked movies get this run's timestamp, so only report update_time for movies with no new clicks.
    clicked_movies = count_clicks_by_movie(clicks).select(
        "movie_id", lit(True).alias("clicked")
    )
    ranked = dashboard.ranked_totals(database.totals()).join(
        clicked_movies, "movie_id", "left"
    )
    stored_time = when(isnull("clicked"), col("update_time"))
    ranked = ranked.select(
        lit("total"),
        "rank_no",
        "movie_id",
        "total_click",
        lit(None),
        lit(None),
        stored_time,
    )
    return top_windows.select(
        lit("rank").alias("target"), "*", lit(None).alias("kept_time")
    ).union(ranked)


HOT_LIST_DATABASE_SYNC_SQL = f"""
WITH {sliding_windows_sql("click_stream")}, {updated_totals_sql("click_stream")},
both_lists AS ({_HOT_LIST_AND_TOTALS_SQL.format(table="click_stream")}),
untouched AS (SELECT 'total' AS target, * FROM stored_totals ANTI JOIN click_stream USING (movie_id))
SELECT target, row_number() OVER (PARTITION BY target ORDER BY click_count DESC, movie_id, window_start) AS rank_no,
       movie_id, click_count, window_start, window_end, make_timestamp(epoch_us(update_time)) AS kept_time
FROM both_lists LEFT JOIN untouched USING (target, movie_id) QUALIFY target = 'total' OR rank_no <= 10"""


def stream_restart_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record each batch's click increments exactly once across an injected failure and restart."""
    job = totals.IncrementLedgerJob(spark, create_scratch_dir(spark, "ledger"))
    replay_with_injected_failure(
        job, read_table(spark, data_dir, "click_stream").select("batch_no", "movie_id")
    )
    return job.result()


STREAM_RESTART_INCREMENTS_SQL = """
SELECT batch_no, movie_id, count(*) AS added,
       sum(count(*)) OVER (PARTITION BY movie_id ORDER BY batch_no)::BIGINT AS total_click
FROM click_stream WHERE movie_id IS NOT NULL GROUP BY batch_no, movie_id"""


def stream_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running click count per movie in the streaming state store."""
    return _run_until_caught_up(
        totals.RunningTotalsJob(spark, create_scratch_dir(spark, "running-totals")),
        data_dir,
        "click_stream",
    )


STREAM_RUNNING_TOTALS_SQL = """
SELECT movie_id, count(*) AS total_click, make_timestamp(epoch_us(max(event_time))) AS last_click
FROM click_stream WHERE movie_id IS NOT NULL GROUP BY movie_id"""


def stream_totals_once_per_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-movie click totals, deduplicating redelivered clicks."""
    job = totals.DistinctClickTotalsJob(
        spark, create_scratch_dir(spark, "distinct-clicks")
    )
    return _run_until_caught_up(job, data_dir, "click_stream")


STREAM_TOTALS_ONCE_PER_CLICK_SQL = """
SELECT movie_id, count(DISTINCT click_id) AS total_click FROM click_stream WHERE movie_id IS NOT NULL GROUP BY movie_id
"""


def stream_category_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly click counts per category, enriching the stream from the catalogue."""
    job = totals.CategoryHoursJob(
        spark,
        create_scratch_dir(spark, "category-hours"),
        read_table(spark, data_dir, "movies"),
    )
    return _run_until_caught_up(job, data_dir, "click_stream")


STREAM_CATEGORY_HOURS_SQL = f"""
WITH {TIMED_CLICKS}, {CATALOG}
SELECT date_trunc('hour', event_time) AS hour_start, coalesce(category, 'unknown') AS category, count(*) AS click_count
FROM timed LEFT JOIN catalog USING (movie_id) GROUP BY 1, 2"""


def stream_leaderboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the ten most clicked movies after every batch, with their ranks from the previous batch."""
    job = totals.LeaderboardHistoryJob(spark, create_scratch_dir(spark, "leaderboards"))
    return _run_replay(job, _clicks(spark, data_dir))


STREAM_LEADERBOARD_HISTORY_SQL = """
WITH batches AS (SELECT batch_no, lag(batch_no) OVER (ORDER BY batch_no) AS earlier FROM click_stream GROUP BY 1),
lists AS (
    SELECT b.batch_no, earlier, movie_id, count(*) AS total_click,
           row_number() OVER (PARTITION BY b.batch_no ORDER BY count(*) DESC, movie_id)::INTEGER AS rank_no
    FROM batches b JOIN click_stream c ON c.batch_no <= b.batch_no WHERE movie_id IS NOT NULL
    GROUP BY b.batch_no, earlier, movie_id QUALIFY rank_no <= 10)
SELECT l.batch_no, l.rank_no, l.movie_id, l.total_click, p.rank_no AS previous_rank
FROM lists l LEFT JOIN lists p ON p.batch_no = l.earlier AND p.movie_id = l.movie_id"""


def approx_hot_movies_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily heavy hitters by click count, with state size independent of the number of movies."""
    return _run_until_caught_up(
        totals.HeavyHittersJob(spark, create_scratch_dir(spark, "heavy-hitters")),
        data_dir,
        "click_stream",
    )


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per movie and sliding window across batches, updating earlier windows as late clicks arrive."""
    return _run_until_caught_up(
        windows.CorrectedWindowsJob(spark, create_scratch_dir(spark, "windows")),
        data_dir,
        "click_stream",
    )


STREAM_WINDOW_COUNTS_SQL = SLIDING_COUNTS_SQL


def stream_window_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each window's counts once, when a ten-second watermark closes it, and drop clicks that arrive later."""
    return _run_closed_windows_job(spark, data_dir).result()


STREAM_WINDOW_WATERMARK_SQL = f"""
WITH {HIGH_WATER_MARKS}, {sliding_windows_sql("timed")},
closed AS (SELECT batch_no, lag(front) OVER (ORDER BY batch_no) - 10000000 AS closed_through FROM fronts)
SELECT movie_id, window_start, window_end, count(*) AS click_count
FROM windows JOIN closed USING (batch_no)
WHERE (closed_through IS NULL OR start_micros + 10000000 > closed_through)
  AND start_micros + 10000000 <= (SELECT epoch_us(max(event_time)) FROM timed) - 10000000
GROUP BY ALL"""


def window_count_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute windows closed by the watermark and return those undercounted due to dropped late clicks."""
    return _run_closed_windows_job(spark, data_dir).corrections(
        _clicks(spark, data_dir)
    )


WINDOW_COUNT_CORRECTIONS_SQL = f"""
WITH emitted AS ({STREAM_WINDOW_WATERMARK_SQL})
SELECT r.*, coalesce(e.click_count, 0) AS emitted_count
FROM ({SLIDING_COUNTS_SQL}) r LEFT JOIN emitted e USING (movie_id, window_start)
WHERE r.window_end <= (SELECT max(window_end) FROM emitted) AND r.click_count <> emitted_count"""


def stream_late_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture clicks more than ten seconds behind the event-time high-water mark, with their lateness."""
    job = windows.LateClicksJob(spark, create_scratch_dir(spark, "late-clicks"))
    return _run_replay(job, read_table(spark, data_dir, "click_stream"))


STREAM_LATE_CLICKS_SQL = f"""
WITH {HIGH_WATER_MARKS}
SELECT click_id, movie_id, event_time, batch_no, front - epoch_us(event_time) AS behind_micros
FROM timed JOIN fronts USING (batch_no) WHERE behind_micros > 10000000"""


def stream_click_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect click bursts per movie: sessions of five or more clicks with gaps of at most ten seconds."""
    return _run_until_caught_up(
        windows.ClickRunsJob(spark, create_scratch_dir(spark, "click-runs")),
        data_dir,
        "click_stream",
    )


STREAM_CLICK_RUNS_SQL = f"""
WITH {TIMED_CLICKS}, gaps AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY movie_id ORDER BY event_time) AS gap FROM timed),
runs AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 10 SECOND) OVER (PARTITION BY movie_id ORDER BY event_time) AS run
    FROM gaps)
SELECT movie_id, min(event_time) AS first_click, max(event_time) AS last_click, count(*) AS click_count
FROM runs GROUP BY movie_id, run HAVING count(*) >= 5"""


def stream_position_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each streamed click to a click log line by its sequence number modulo the log length."""
    job = serving.PositionLookupJob(
        spark,
        create_scratch_dir(spark, "positions"),
        read_table(spark, data_dir, "click_log"),
    )
    return _run_until_caught_up(job, data_dir, "click_stream")


STREAM_POSITION_LOOKUP_SQL = """
WITH lines AS (SELECT *, row_number() OVER (ORDER BY line_id) - 1 AS place FROM click_log),
clicks AS (SELECT click_id, (SELECT nullif(count(*), 0) FROM click_log) AS n FROM click_stream)
SELECT click_id, line_id, movie_str, time_str FROM clicks JOIN lines ON place = (click_id % n + n) % n"""


def stream_reco_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve streaming requests from the store, falling back to the previous hour's most clicked movies."""
    recos, clicks = read_tables(spark, data_dir, "stored_recos", "click_stream")
    job = serving.RecoServingJob(
        spark, create_scratch_dir(spark, "serving"), recos, clicks
    )
    return _run_until_caught_up(job, data_dir, "reco_requests")


STREAM_RECO_SERVING_SQL = f"""
WITH {TIMED_CLICKS}, newest AS (
    SELECT DISTINCT user_id, movie_id FROM stored_recos QUALIFY written_at = max(written_at) OVER (PARTITION BY user_id)
), hottest AS (
    SELECT hour_start, movie_id FROM (SELECT date_trunc('hour', event_time) AS hour_start, movie_id FROM timed)
    GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY count(*) DESC, movie_id) <= 3)
SELECT request_id, movie_id, 'stored' AS origin FROM reco_requests JOIN newest USING (user_id)
UNION ALL
SELECT request_id, hottest.movie_id::VARCHAR, 'hot' FROM reco_requests ANTI JOIN newest USING (user_id)
JOIN hottest ON hour_start + INTERVAL 1 HOUR = date_trunc('hour', make_timestamp(epoch_us(requested_at)))"""


def stream_reco_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each streamed rating of a recommended movie to the user's latest request in the prior 24 hours."""
    recos = read_table(spark, data_dir, "stored_recos")
    job = conversions.ConversionsJob(
        spark, create_scratch_dir(spark, "conversions"), recos
    )
    requests, rating_lines = (
        stream_table(spark, data_dir, name)
        for name in ("reco_requests", "rating_lines")
    )
    job.catch_up(conversions.union_input_streams(requests, rating_lines))
    return job.result()


STREAM_RECO_CONVERSIONS_SQL = f"""
WITH {PARSED_RATINGS}, credits AS (
    SELECT line_id, request_id, l.user_id, l.movie_id, rating,
           rated_at::HUGEINT * 1000000 - epoch_us(requested_at) AS delay_micros
    FROM parsed_ratings l JOIN reco_requests r ON r.user_id = l.user_id::VARCHAR
    JOIN stored_recos s ON s.user_id = r.user_id AND s.movie_id = l.movie_id::VARCHAR AND written_at <= requested_at
    WHERE status = 'ok')
SELECT * REPLACE (delay_micros::BIGINT AS delay_micros) FROM credits WHERE delay_micros BETWEEN 0 AND 86400000000
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY delay_micros, request_id DESC) = 1"""


def stream_rating_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running mean rating per movie, using only each user's latest rating."""
    return _run_until_caught_up(
        ratings.RatingAveragesJob(spark, create_scratch_dir(spark, "averages")),
        data_dir,
        "ratings",
    )


STREAM_RATING_AVERAGES_SQL = f"""
WITH {LATEST_RATINGS} SELECT movie_id, count(*) AS rater_count, avg(rating) AS mean_rating FROM latest GROUP BY movie_id"""


def stream_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain as rating files arrive and report whether each batch's model passed validation for publishing."""
    movies, rating_history = read_tables(spark, data_dir, "movies", "ratings")
    job = ratings.ModelRefreshJob(
        spark, create_scratch_dir(spark, "model-refresh"), movies, rating_history
    )
    job.recos.start_from(read_table(spark, data_dir, "stored_recos"))
    job.replay_files(read_table(spark, data_dir, "rating_lines"))
    return job.result()


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "click_stream").select(
        "movie_id", "event_time", "batch_no"
    )


def _run_closed_windows_job(
    spark: SparkSession, data_dir: str
) -> windows.ClosedWindowsJob:
    job = windows.ClosedWindowsJob(spark, create_scratch_dir(spark, "closed-windows"))
    job.replay(_clicks(spark, data_dir), flush=True)
    return job


def _run_replay(job: StreamJob, table: DataFrame) -> DataFrame:
    job.replay(table)
    return job.result()


def _run_until_caught_up(job: StreamJob, data_dir: str, table: str) -> DataFrame:
    job.catch_up(stream_table(job.spark, data_dir, table))
    return job.result()
