"""Queries that write the dashboard's tables and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from marquee.analytics import dashboard
from marquee.analytics.clicks import count_clicks_by_movie
from marquee.jobs.merges import backfill_totals
from marquee.plans.sql_fragments import (
    PARSED_LOG,
    updated_totals_sql,
    sliding_windows_sql,
)
from marquee.sinks.popularity import HotListTable, TotalsTable
from marquee.sources.tables import read_table
from marquee.workspace import create_scratch_dir


def totals_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all movies by their all-time clicks, with a formatted update time."""
    return dashboard.leaderboard(_compute_current_totals(spark, data_dir))


TOTALS_LEADERBOARD_SQL = f"""
WITH {updated_totals_sql("click_stream")}
SELECT movie_id, row_number() OVER (ORDER BY total_click DESC, movie_id) AS rank_no, total_click,
       coalesce(strftime(update_time, '%Y-%m-%d %H:%M:%S'), '--') AS update_text
FROM totals"""


def totals_chart_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most clicked movies of all time, with labels for the bar chart."""
    return dashboard.chart(_compute_current_totals(spark, data_dir))


TOTALS_CHART_TOP10_SQL = f"""
SELECT rank_no::INTEGER AS rank_no, movie_id, '电影' || movie_id AS label, total_click
FROM ({TOTALS_LEADERBOARD_SQL}) WHERE rank_no <= 10"""


def hot_rank_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest batch's hot list and read back its top ten movie windows by click count."""
    clicks = read_table(spark, data_dir, "click_stream")
    latest_batch_no = clicks.agg(F.max("batch_no")).first()[0]
    hot_list = HotListTable(spark, create_scratch_dir(spark, "hot-list"))
    hot_list.replace_from(clicks.filter(col("batch_no") == latest_batch_no))
    return dashboard.busiest_windows(hot_list.read()).drop("create_time")


HOT_RANK_TOP10_SQL = f"""
WITH {sliding_windows_sql("click_stream")}
SELECT row_number() OVER (ORDER BY count(*) DESC, movie_id, window_start)::INTEGER AS rank_no,
       movie_id, count(*) AS click_count, window_start, window_end
FROM windows WHERE batch_no = (SELECT max(batch_no) FROM click_stream)
GROUP BY movie_id, window_start, window_end QUALIFY rank_no <= 10"""


def totals_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stored totals from the archived click log and return the merge action for each movie."""
    return backfill_totals(
        _load_stored_totals(spark, data_dir), read_table(spark, data_dir, "click_log")
    )


TOTALS_BACKFILL_SQL = f"""
WITH {PARSED_LOG}, {updated_totals_sql("parsed_log")}
SELECT movie_id, t.total_click - coalesce(s.total_click, 0) AS added, t.total_click, t.update_time,
       CASE WHEN s.total_click IS NULL THEN 'inserted' WHEN added > 0 THEN 'updated' ELSE 'kept' END AS action
FROM totals t LEFT JOIN stored_totals s USING (movie_id)"""


def _load_stored_totals(spark: SparkSession, data_dir: str) -> TotalsTable:
    totals = TotalsTable(spark, create_scratch_dir(spark, "totals"))
    totals.start_from(read_table(spark, data_dir, "stored_totals"))
    return totals


def _compute_current_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = _load_stored_totals(spark, data_dir)
    totals.add_counts(
        count_clicks_by_movie(read_table(spark, data_dir, "click_stream"))
    )
    return totals.read()
