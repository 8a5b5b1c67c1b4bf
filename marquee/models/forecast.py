"""Next-day click forecasts from a single linear model shared by all movies."""

from __future__ import annotations

import operator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    explode,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    unix_date,
    when,
)

from marquee.analytics.clicks import count_daily_clicks
from marquee.workspace import materialize_with_metrics

FEATURES = ("previous_clicks", "recent_mean")


def backtest_latest_day(clicks: DataFrame, history_days: int = 7) -> DataFrame:
    """Forecast the latest day from earlier days; return forecast and actual clicks for each previously clicked movie."""
    daily = count_daily_clicks(clicks).select(
        "movie_id", unix_date("click_day").alias("day"), "click_count"
    )
    daily, day_range = materialize_with_metrics(
        daily, "daily-clicks", first=F.min("day"), last=F.max("day")
    )
    first_day, last_day = (
        lit(day_range[bound]).cast("int") for bound in ("first", "last")
    )
    window_days = least(col("day") - first_day, lit(history_days))
    examples = _build_training_examples(daily, history_days).withColumn(
        "recent_mean", try_divide("recent_clicks", window_days)
    )
    weights = _fit_weights(
        examples.filter((col("day") < last_day) & (col("recent_clicks") > 0))
    )
    forecast = reduce(
        operator.add,
        (col(name) * weight for name, weight in zip(FEATURES, weights, strict=True)),
    )
    return (
        daily.filter(col("day") < last_day)
        .select("movie_id")
        .distinct()
        .join(examples.filter(col("day") == last_day), "movie_id", "left")
        .fillna(0)
        .select(
            "movie_id",
            date_from_unix_date(last_day).alias("click_day"),
            "previous_clicks",
            "actual_clicks",
            greatest(forecast, lit(0.0)).alias("forecast"),
        )
    )


def _build_training_examples(daily: DataFrame, history_days: int) -> DataFrame:
    """Explode daily counts into lag features for each movie and day with clicks that day or in its lookback window."""
    lag, count = col("lag"), col("click_count")
    return (
        daily.withColumn("lag", explode(sequence(lit(0), lit(history_days))))
        .groupBy("movie_id", (col("day") + lag).alias("day"))
        .agg(
            F.sum(when(lag == 0, count).otherwise(0)).alias("actual_clicks"),
            F.sum(when(lag == 1, count).otherwise(0)).alias("previous_clicks"),
            F.sum(when(lag > 0, count).otherwise(0)).alias("recent_clicks"),
        )
    )


def _fit_weights(examples: DataFrame) -> list[float]:
    """Fit least-squares weights for ``FEATURES`` in one aggregation; with no rows, fall back to a naive forecast.

    The variance of a count grows with its mean, so rows are weighted by the inverse; otherwise the
    most-clicked movie would dominate the fit.
    """
    weight = 1 / (1 + col("recent_mean"))
    sums = (
        array(*(F.sum(weight * col(a) * col(b)) for b in (*FEATURES, "actual_clicks")))
        for a in FEATURES
    )
    normal_equations = np.array(examples.agg(*sums).first(), dtype=float)
    if np.isnan(normal_equations).any():
        return [1.0, 0.0]
    return np.linalg.lstsq(normal_equations[:, :-1], normal_equations[:, -1])[
        0
    ].tolist()
