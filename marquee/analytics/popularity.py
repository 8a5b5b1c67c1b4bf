"""Popularity reports over the click history.

Each report starts with a map-side partial aggregation to limit skew, so even a movie with a third of
all clicks is reduced to a few rows before any join or window function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from marquee.analytics.catalog import with_movie_details
from marquee.analytics.clicks import (
    HOT_WINDOW,
    SlidingWindow,
    count_daily_clicks,
    count_clicks_by_movie,
    filter_complete_clicks,
    count_clicks_by_window,
    format_window_bounds,
)
from marquee.functions.times import (
    MICROS_PER_DAY,
    SECONDS_PER_HOUR,
    period_index,
    period_start,
    utc_day,
)
from marquee.operators.ranking import number_rows, running_sum, top_k_per_group

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def rank_movies_per_window(
    clicks: DataFrame, k: int = 10, window: SlidingWindow = HOT_WINDOW
) -> DataFrame:
    """Return the ``k`` most clicked movies in each sliding window."""
    ranked = top_k_per_group(
        count_clicks_by_window(clicks, window),
        ["window_start"],
        [desc("click_count"), "movie_id"],
        k,
    )
    return format_window_bounds(ranked).select(
        "window_start", "rank_no", "window_end", "movie_id", "click_count"
    )


def build_daily_category_charts(
    clicks: DataFrame, movies: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` most clicked movies per category and day, with titles."""
    counts = with_movie_details(count_daily_clicks(clicks), movies, "title", "category")
    ranked = top_k_per_group(
        counts, ["click_day", "category"], [desc("click_count"), "movie_id"], k
    )
    return ranked.select(
        "click_day", "category", "rank_no", "movie_id", "title", "click_count"
    )


def compute_daily_running_totals(
    clicks: DataFrame, opening_totals: DataFrame
) -> DataFrame:
    """Compute each movie's daily click count and running total, starting from ``opening_totals``."""
    opening = opening_totals.select("movie_id", col("total_click").alias("opening"))
    cumulative_clicks = F.sum("click_count").over(
        Window.partitionBy("movie_id").orderBy("click_day")
    )
    total = (zeroifnull("opening") + cumulative_clicks).alias("total_click")
    return (
        count_daily_clicks(clicks)
        .join(opening, "movie_id", "left")
        .select("movie_id", "click_day", "click_count", total)
    )


def rank_trending_movies(clicks: DataFrame, smoothing: int = 10) -> DataFrame:
    """Rank movies by the ratio of clicks in the latest 24 hours to clicks in the previous 24 hours.

    ``smoothing`` is added to both counts so that small changes, such as one click to three, do not rank as trends.
    """
    complete_clicks = filter_complete_clicks(clicks)
    event_time = col("event_time")
    # Collect the bound as a literal so the filter is pushed down to the scan and can skip older files.
    max_micros = complete_clicks.agg(unix_micros(F.max(event_time))).first()[0] or 0
    one_day_ago, two_days_ago = (
        timestamp_micros(lit(max_micros - days * MICROS_PER_DAY)) for days in (1, 2)
    )
    counts = (
        complete_clicks.filter(event_time > two_days_ago)
        .groupBy("movie_id")
        .agg(
            count_if(event_time > one_day_ago).alias("recent_clicks"),
            count_if(event_time <= one_day_ago).alias("earlier_clicks"),
        )
    )
    growth = (col("recent_clicks") + smoothing) / (col("earlier_clicks") + smoothing)
    return number_rows(
        counts.withColumn("growth", growth), [desc("growth"), "movie_id"]
    )


def compute_decayed_scores(clicks: DataFrame, half_life_days: float = 1.0) -> DataFrame:
    """Sum each movie's clicks, weighted by exponential decay with a half-life of ``half_life_days``."""
    weight = F.pow(0.5, col("age_micros") / (half_life_days * MICROS_PER_DAY))
    by_movie = _with_age(clicks).groupBy("movie_id")
    return by_movie.agg(
        count("*").alias("click_count"), F.sum(weight).alias("hot_score")
    )


def detect_click_spikes(
    clicks: DataFrame, min_clicks: int = 10, factor: int = 5, lookback_hours: int = 24
) -> DataFrame:
    """Find hours when a movie's clicks exceed ``factor`` times its hourly mean over the prior ``lookback_hours``.

    The first ``lookback_hours`` of the data are never flagged because they lack a full baseline.
    """
    hour = col("hour")
    click_count = col("click_count")
    hourly = filter_complete_clicks(clicks).withColumn(
        "hour", period_index("event_time", SECONDS_PER_HOUR)
    )
    lookback_window = (
        Window.partitionBy("movie_id").orderBy(hour).rangeBetween(-lookback_hours, -1)
    )
    return (
        hourly.groupBy("movie_id", hour)
        .agg(count("*").alias("click_count"))
        .withColumn(
            "prior_clicks", coalesce(F.sum(click_count).over(lookback_window), lit(0))
        )
        .filter(
            (click_count >= min_clicks)
            & (click_count * lookback_hours > col("prior_clicks") * factor)
        )
        .filter(hour >= hourly.agg(F.min(hour)).scalar() + lookback_hours)
        .select(
            "movie_id",
            period_start(hour, SECONDS_PER_HOUR).alias("hour_start"),
            click_count,
            "prior_clicks",
        )
    )


def build_category_rollup(clicks: DataFrame, movies: DataFrame) -> DataFrame:
    """Count clicks and distinct movies by category and day, with subtotals for each and a grand total."""
    grain = lit(["category_day", "category", "day", "all"])[grouping_id().cast("int")]
    return (
        with_movie_details(count_daily_clicks(clicks), movies, "category")
        .cube("category", "click_day")
        .agg(
            grain.alias("grain"),
            F.sum("click_count").alias("click_count"),
            count_distinct("movie_id").alias("movie_count"),
        )
        .select("grain", "category", "click_day", "click_count", "movie_count")
    )


def compute_long_tail(clicks: DataFrame, head_percent: int = 80) -> DataFrame:
    """Compute each movie's cumulative share of clicks and label it ``head`` or ``tail``.

    The head is the smallest set of movies that accounts for at least ``head_percent`` percent of clicks.
    """
    ranked = number_rows(
        count_clicks_by_movie(clicks).drop("last_click"),
        [desc("click_count"), "movie_id"],
    )
    cumulative_clicks = col("clicks_through")
    total_clicks = col("all_clicks")
    is_head = (
        cumulative_clicks - col("click_count")
    ) * 100 < total_clicks * head_percent
    return (
        running_sum(ranked, "rank_no", "click_count", "clicks_through")
        .withColumn("all_clicks", ranked.agg(F.sum("click_count")).scalar())
        .select(
            "movie_id",
            "click_count",
            "rank_no",
            (cumulative_clicks / total_clicks).alias("cumulative_share"),
            when(is_head, "head").otherwise("tail").alias("tier"),
        )
    )


def compute_window_load_quantiles(
    clicks: DataFrame, window: SlidingWindow = HOT_WINDOW
) -> DataFrame:
    """Compute the approximate p50, p90 and p99 and the exact maximum of clicks per window for each day."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    window_loads = (
        filter_complete_clicks(clicks)
        .groupBy(window.over("event_time"))
        .agg(count("*").alias("load"))
    )
    daily_stats = window_loads.groupBy(utc_day("window.start").alias("click_day")).agg(
        count("*").alias("window_count"),
        percentile_approx("load", list(quantiles.values()), _QUANTILE_ACCURACY).alias(
            "estimates"
        ),
        F.max("load").alias("max_load"),
    )
    quantile_cols = (
        col("estimates")[index].alias(name) for index, name in enumerate(quantiles)
    )
    return daily_stats.select("click_day", "window_count", *quantile_cols, "max_load")


def _with_age(clicks: DataFrame) -> DataFrame:
    """Add ``age_micros``, measured from the latest event time so that reruns are deterministic."""
    complete_clicks = filter_complete_clicks(clicks)
    max_micros = complete_clicks.agg(unix_micros(F.max("event_time"))).scalar()
    return complete_clicks.withColumn(
        "age_micros", max_micros - unix_micros("event_time")
    )
