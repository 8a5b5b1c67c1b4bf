"""Approximate distinct rater counts per category, using compact, mergeable monthly HyperLogLog sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    substring_index,
    timestamp_seconds,
    trunc,
)

from marquee.analytics.catalog import with_movie_details
from marquee.analytics.ratings import filter_timestamped_ratings
from marquee.functions.times import utc_day

SUMMARY_SCHEMA = (
    "category string, period_name string, user_sketch binary, rating_count bigint"
)

# 2^14 registers: at most 16 KiB per sketch, for a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def build_monthly_summaries(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Build an HLL sketch of user ids and an exact rating count per category and UTC month (``yyyy-MM``)."""
    month = trunc(utc_day(timestamp_seconds("rated_at")), "month").alias("month")
    period_name = substring_index(col("month").cast("string"), "-", 2).alias(
        "period_name"
    )
    return (
        with_movie_details(filter_timestamped_ratings(ratings), movies, "category")
        .groupBy("category", month)
        .agg(
            hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("user_sketch"),
            count("*").alias("rating_count"),
        )
        .select("category", period_name, "user_sketch", "rating_count")
    )


def estimate_monthly_audiences(summaries: DataFrame) -> DataFrame:
    """Estimate distinct users per category and month."""
    user_estimate = hll_sketch_estimate("user_sketch").alias("user_estimate")
    return summaries.select("category", "period_name", user_estimate, "rating_count")


def estimate_combined_audiences(
    summaries: DataFrame, period_name: str, months: Sequence[str] | None = None
) -> DataFrame:
    """Estimate distinct users per category by merging the sketches for ``months`` (all by default)."""
    selected = (
        summaries
        if months is None
        else summaries.filter(col("period_name").isin(list(months)))
    )
    return selected.groupBy("category").agg(
        lit(period_name).alias("period_name"),
        hll_sketch_estimate(hll_union_agg("user_sketch")).alias("user_estimate"),
        F.sum("rating_count").alias("rating_count"),
    )
