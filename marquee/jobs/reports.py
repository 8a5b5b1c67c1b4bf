"""Reports materialised as tables, so that each period can be recomputed independently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.analytics.audiences import SUMMARY_SCHEMA, build_monthly_summaries
from marquee.analytics.popularity import build_daily_category_charts
from marquee.sinks.versioned import VersionedTable, upsert_by_key

CHART_SCHEMA = "click_day date, category string, rank_no int, movie_id bigint, title string, click_count bigint"


def publish_daily_charts(clicks: DataFrame, movies: DataFrame, path: str) -> DataFrame:
    """Overwrite the charts for only the days in ``clicks``, and return the full table."""
    charts = VersionedTable(
        clicks.sparkSession,
        path,
        CHART_SCHEMA,
        merge=upsert_by_key("click_day"),
        layout=lambda df: df.hint("rebalance", "click_day"),
        partition_by=["click_day"],
    )
    charts.add(build_daily_category_charts(clicks, movies))
    return charts.read()


class AudienceTable(VersionedTable):
    """Sketches of the distinct raters per category and month."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, SUMMARY_SCHEMA, upsert_by_key("period_name"))

    def summarise(self, ratings: DataFrame, movies: DataFrame) -> None:
        """Overwrite the sketches for only the months in ``ratings``."""
        self.add(build_monthly_summaries(ratings, movies))
