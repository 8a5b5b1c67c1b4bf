"""Batch queries on the click history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.analytics import lateness, popularity
from marquee.analytics.clicks import (
    assign_buckets,
    count_clicks_by_window,
    format_window_bounds,
)
from marquee.jobs.loads import load_click_log
from marquee.jobs.reports import publish_daily_charts
from marquee.jobs.retention import ClickArchive
from marquee.models.forecast import backtest_latest_day
from marquee.plans.sql_fragments import (
    CATALOG,
    HIGH_WATER_MARKS,
    PARSED_LOG,
    TIMED_CLICKS,
    sliding_windows_sql,
)
from marquee.sources.csv_lines import parse_click_log
from marquee.sources.tables import read_table, read_tables
from marquee.workspace import create_scratch_dir

_AGED = f"{TIMED_CLICKS}, aged AS (SELECT *, epoch_us(max(event_time) OVER ()) - epoch_us(event_time) AS age FROM timed)"

_CATEGORISED = f"""{TIMED_CLICKS}, {CATALOG}, categorised AS (
    SELECT movie_id, event_time::DATE AS click_day,
           coalesce(category, 'unknown') AS category, coalesce(title, 'unknown') AS title
    FROM timed LEFT JOIN catalog USING (movie_id))"""


def click_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the text click log by day and return each line, read back from the archive or quarantine."""
    loaded = load_click_log(
        read_table(spark, data_dir, "click_log"),
        create_scratch_dir(spark, "click-load"),
    )
    return loaded.lines.select("line_id", "movie_id", "event_time")


CLICK_LOG_LOAD_SQL = (
    f"WITH {PARSED_LOG} SELECT line_id, movie_id, event_time FROM parsed_log"
)


def click_archive_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the click log by batch, retaining raw clicks for seven days and daily counts for older data."""
    archive = ClickArchive(spark, create_scratch_dir(spark, "click-archive"))
    archive.take_in(read_table(spark, data_dir, "click_log"))
    return archive.read()


CLICK_ARCHIVE_RETENTION_SQL = f"""
WITH {PARSED_LOG}, clicks AS (
    SELECT *, event_time::DATE AS click_day, max(event_time::DATE) OVER () - event_time::DATE < 7 AS is_recent
    FROM parsed_log WHERE movie_id IS NOT NULL AND event_time IS NOT NULL)
SELECT 'raw' AS tier, click_day, movie_id, line_id, event_time, 1::BIGINT AS click_count FROM clicks WHERE is_recent
UNION ALL SELECT 'daily', click_day, movie_id, NULL, NULL, count(*) FROM clicks WHERE NOT is_recent GROUP BY 2, 3"""


def click_bucket_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign clicks to three buckets in a 2:1:1 ratio by sequence number."""
    return assign_buckets(read_table(spark, data_dir, "click_stream"))


CLICK_BUCKET_ASSIGN_SQL = """
SELECT click_id, make_timestamp(epoch_us(event_time)) AS event_time,
       CASE WHEN click_id & 7 < 4 THEN 101 WHEN click_id & 7 < 6 THEN 102 ELSE 105 END AS bucket_id
FROM click_stream"""


def sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per movie and sliding window over the full history in one batch."""
    return format_window_bounds(
        count_clicks_by_window(read_table(spark, data_dir, "click_stream"))
    )


SLIDING_COUNTS_SQL = f"""
WITH {sliding_windows_sql("click_stream")}
SELECT movie_id, window_start, window_end, count(*) AS click_count FROM windows GROUP BY ALL"""


def window_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most clicked movies in each sliding window."""
    return popularity.rank_movies_per_window(
        read_table(spark, data_dir, "click_stream")
    )


WINDOW_TOP10_SQL = f"""
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY click_count DESC, movie_id)::INT AS rank_no,
       window_end, movie_id, click_count
FROM ({SLIDING_COUNTS_SQL}) QUALIFY rank_no <= 10"""


def daily_category_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten most clicked movies per day and category."""
    clicks, movies = read_tables(spark, data_dir, "click_stream", "movies")
    return publish_daily_charts(clicks, movies, create_scratch_dir(spark, "charts"))


DAILY_CATEGORY_TOP10_SQL = f"""
WITH {_CATEGORISED}
SELECT click_day, category,
       row_number() OVER (PARTITION BY click_day, category ORDER BY count(*) DESC, movie_id)::INTEGER AS rank_no,
       movie_id, title, count(*) AS click_count
FROM categorised GROUP BY click_day, category, movie_id, title QUALIFY rank_no <= 10"""


def daily_totals_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's daily running total of logged and live clicks, starting from its stored total."""
    logged = parse_click_log(read_table(spark, data_dir, "click_log")).select(
        "movie_id", "event_time"
    )
    live = read_table(spark, data_dir, "click_stream").select("movie_id", "event_time")
    return popularity.compute_daily_running_totals(
        logged.union(live), read_table(spark, data_dir, "stored_totals")
    )


DAILY_TOTALS_HISTORY_SQL = f"""
WITH {TIMED_CLICKS}, {PARSED_LOG}, daily AS (
    SELECT movie_id, event_time::DATE AS click_day, count(*) AS click_count
    FROM (SELECT movie_id, event_time FROM timed UNION ALL SELECT movie_id, event_time FROM parsed_log)
    WHERE movie_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL)
SELECT movie_id, click_day, click_count,
       (coalesce(total_click, 0) + sum(click_count) OVER (PARTITION BY movie_id ORDER BY click_day))::BIGINT
           AS total_click
FROM daily LEFT JOIN stored_totals USING (movie_id)"""


def trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank movies by click growth in the latest 24 hours relative to the previous 24 hours."""
    return popularity.rank_trending_movies(read_table(spark, data_dir, "click_stream"))


TRENDING_MOVIES_SQL = f"""
WITH {_AGED}
SELECT *, row_number() OVER (ORDER BY growth DESC, movie_id) AS rank_no
FROM (SELECT movie_id, count(*) FILTER (age < 86400e6) AS recent_clicks,
             count(*) FILTER (age >= 86400e6) AS earlier_clicks, (recent_clicks + 10) / (earlier_clicks + 10) AS growth
      FROM aged WHERE age < 2 * 86400e6 GROUP BY movie_id)"""


def decayed_hot_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each movie by its clicks, using exponential decay with a one-day half-life."""
    return popularity.compute_decayed_scores(
        read_table(spark, data_dir, "click_stream")
    )


DECAYED_HOT_SCORE_SQL = f"""
WITH {_AGED}
SELECT movie_id, count(*) AS click_count, sum(pow(0.5, age / 86400e6)) AS hot_score FROM aged GROUP BY movie_id"""


def click_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the hours in which a movie's clicks spike above its trailing average."""
    return popularity.detect_click_spikes(read_table(spark, data_dir, "click_stream"))


CLICK_SPIKE_ALERTS_SQL = f"""
WITH {TIMED_CLICKS}, hourly AS (
    SELECT movie_id, date_trunc('hour', event_time) AS hour_start, count(*) AS click_count FROM timed GROUP BY ALL)
SELECT h.movie_id, h.hour_start, h.click_count, coalesce(sum(p.click_count), 0)::BIGINT AS prior_clicks
FROM hourly h LEFT JOIN hourly p
    ON p.movie_id = h.movie_id AND p.hour_start < h.hour_start AND p.hour_start >= h.hour_start - INTERVAL 24 HOUR
WHERE h.click_count >= 10 AND h.hour_start >= (SELECT min(hour_start) FROM hourly) + INTERVAL 24 HOUR
GROUP BY h.movie_id, h.hour_start, h.click_count HAVING 24 * h.click_count > 5 * prior_clicks"""


def click_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks and distinct movies by category and day, with subtotals and a grand total."""
    clicks, movies = read_tables(spark, data_dir, "click_stream", "movies")
    return popularity.build_category_rollup(clicks, movies)


CLICK_CATEGORY_ROLLUP_SQL = f"""
WITH {_CATEGORISED}
SELECT if(category IS NULL, if(click_day IS NULL, 'all', 'day'), if(click_day IS NULL, 'category', 'category_day'))
           AS grain,
       category, click_day, count(*) AS click_count, count(DISTINCT movie_id) AS movie_count
FROM categorised GROUP BY CUBE (category, click_day) HAVING count(*) > 0"""


def popularity_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's cumulative click share and classify it as head or long tail."""
    return popularity.compute_long_tail(read_table(spark, data_dir, "click_stream"))


POPULARITY_LONG_TAIL_SQL = """
SELECT movie_id, click_count, row_number() OVER ranking AS rank_no,
       sum(click_count) OVER ranking / sum(click_count) OVER () AS cumulative_share,
       if(5 * (sum(click_count) OVER ranking - click_count) < 4 * sum(click_count) OVER (), 'head', 'tail') AS tier
FROM (SELECT movie_id, count(*) AS click_count FROM click_stream WHERE movie_id IS NOT NULL GROUP BY movie_id)
WINDOW ranking AS (ORDER BY click_count DESC, movie_id)"""


def approx_window_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's typical and peak number of clicks per sliding window."""
    return popularity.compute_window_load_quantiles(
        read_table(spark, data_dir, "click_stream")
    )


def click_lateness_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clicks per batch that would be late under each of several watermark delays."""
    return lateness.count_late_clicks_by_delay(
        read_table(spark, data_dir, "click_stream")
    )


CLICK_LATENESS_BY_DELAY_SQL = f"""
WITH {HIGH_WATER_MARKS}
SELECT batch_no, delay_seconds, count(*) FILTER (front - epoch_us(event_time) > delay_seconds * 1e6) AS late_clicks,
       count(*) AS click_count, late_clicks / click_count AS late_share
FROM (SELECT *, unnest([10, 60, 600, 3600, 21600, 86400, 172800]) AS delay_seconds FROM fronts)
JOIN timed USING (batch_no) GROUP BY batch_no, delay_seconds"""


def click_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each movie's clicks on the latest day from prior days, returning predictions and actuals."""
    return backtest_latest_day(read_table(spark, data_dir, "click_stream"))
