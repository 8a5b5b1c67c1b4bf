"""Audit reports for stored recommendations: hit rates, catalog coverage and request outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    timestamp_seconds,
    try_divide,
    when,
    zeroifnull,
)

from marquee.analytics.catalog import UNKNOWN, deduplicate_movies
from marquee.analytics.clicks import count_clicks_by_movie
from marquee.analytics.ratings import (
    LIKE_THRESHOLD,
    RATING_KEY_COLUMNS,
    filter_timestamped_ratings,
    filter_valid_ratings,
)
from marquee.functions.parsing import canonical_id
from marquee.functions.times import utc_day
from marquee.operators.joins import lookup, measure_bytes


def compute_hit_rates(recos: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute each run's hit rate and its counts of recommendations already rated, rated later (hits) and liked."""
    outcomes = (
        filter_timestamped_ratings(ratings)
        .groupBy(RATING_KEY_COLUMNS)
        .agg(
            timestamp_seconds(F.min("rated_at")).alias("first_rated"),
            F.max("rating").alias("best_rating"),
        )
    )
    is_hit = col("first_rated") > col("written_at")
    return (
        recos.withColumns(
            {name: canonical_id(col(name)) for name in RATING_KEY_COLUMNS}
        )
        .join(outcomes, RATING_KEY_COLUMNS, "left")
        .groupBy("written_at")
        .agg(
            count("*").alias("reco_count"),
            count_if(~is_hit).alias("known_count"),
            count_if(is_hit).alias("hit_count"),
            count_if(is_hit & (col("best_rating") >= LIKE_THRESHOLD)).alias(
                "liked_count"
            ),
        )
        .withColumn(
            "hit_rate", try_divide("hit_count", col("reco_count") - col("known_count"))
        )
    )


def compute_category_coverage(recos: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute each category's catalog coverage and the share of its recommendations that go to its top movie."""
    catalog = deduplicate_movies(movies).select("movie_id", "category").fillna(UNKNOWN)
    category_stats = (
        catalog.join(_count_recos_per_movie(recos), "movie_id", "left")
        .groupBy("category")
        .agg(
            count("*").alias("movie_count"),
            count("reco_count").alias("recommended_movies"),
            F.sum("reco_count").alias("reco_count"),
            F.max("reco_count").alias("top_movie_count"),
        )
    )
    reco_pairs = recos.select(
        "user_id", canonical_id(col("movie_id")).alias("movie_id")
    )
    user_counts = (
        lookup(
            reco_pairs,
            catalog,
            "movie_id",
            measure_bytes(movies.select(catalog.columns)),
        )
        .groupBy("category")
        .agg(count_distinct("user_id").alias("user_count"))
    )
    return category_stats.join(user_counts, "category", "left").select(
        "category",
        "movie_count",
        "recommended_movies",
        zeroifnull("reco_count").alias("reco_count"),
        zeroifnull("user_count").alias("user_count"),
        (col("recommended_movies") / col("movie_count")).alias("coverage"),
        (col("top_movie_count") / col("reco_count")).alias("top_movie_share"),
    )


def count_request_outcomes(
    requests: DataFrame, recos: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Count requests and distinct users per UTC day and ``outcome``.

    The outcome is ``answered`` if the user has stored recommendations, ``not_scored`` if they have valid ratings
    but no recommendations, ``no_ratings`` if they have neither, or ``malformed`` if the user id is invalid.
    """
    request_counts = requests.groupBy(
        utc_day("requested_at").alias("request_day"), "user_id"
    ).count()
    scored_users = recos.select("user_id").distinct().withColumn("is_stored", lit(True))
    raters = (
        filter_valid_ratings(ratings).select(col("user_id").cast("string")).distinct()
    )
    outcome = (
        when(col("is_stored"), "answered")
        .when(col("has_rated"), "not_scored")
        .when(canonical_id(col("user_id")).isNotNull(), "no_ratings")
        .otherwise("malformed")
    )
    return (
        request_counts.join(scored_users, "user_id", "left")
        .join(raters.withColumn("has_rated", lit(True)), "user_id", "left")
        .groupBy("request_day", outcome.alias("outcome"))
        .agg(
            F.sum("count").alias("request_count"), count("user_id").alias("user_count")
        )
    )


def build_movie_scorecard(
    movies: DataFrame, clicks: DataFrame, ratings: DataFrame, recos: DataFrame
) -> DataFrame:
    """Return click, rating and recommendation metrics per catalog movie, aggregating each input before joining."""
    by_movie = filter_valid_ratings(ratings).groupBy("movie_id")
    rating_stats = by_movie.agg(
        count("*").alias("rating_count"), avg("rating").alias("mean_rating")
    )
    scorecard = deduplicate_movies(movies).fillna(UNKNOWN)
    for metrics in (
        count_clicks_by_movie(clicks).drop("last_click"),
        rating_stats,
        _count_recos_per_movie(recos),
    ):
        scorecard = scorecard.join(metrics, "movie_id", "left")
    return scorecard.fillna(0, ["click_count", "rating_count", "reco_count"])


def _count_recos_per_movie(recos: DataFrame) -> DataFrame:
    return recos.groupBy(canonical_id(col("movie_id")).alias("movie_id")).agg(
        count("*").alias("reco_count")
    )
