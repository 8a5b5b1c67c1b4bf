"""Rating validation, deduplication and reports that do not require a trained model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    lit,
    row_number,
    struct,
    when,
)

from marquee.analytics.catalog import with_movie_details
from marquee.functions.numeric import is_finite, round_for_ties
from marquee.operators.ranking import top_k_per_group
from marquee.workspace import materialize

RATING_KEY_COLUMNS = ["user_id", "movie_id"]

# Values of the ``kind`` column in results that contain both users and movies.
USER = "user"
MOVIE = "movie"

# Minimum rating that counts as a like.
LIKE_THRESHOLD = 4.0

# The end of the year 2099 in epoch seconds; larger values are assumed to use a different time unit.
MAX_VALID_EPOCH_SECONDS = 4_102_444_799


def filter_complete_ratings(ratings: DataFrame) -> DataFrame:
    """Select ``(user_id, movie_id, rating)`` and drop rows where any of them is null or NaN."""
    return ratings.select(*RATING_KEY_COLUMNS, "rating").dropna()


def filter_ratings_with_ids(ratings: DataFrame) -> DataFrame:
    """Return rows with a non-null ``user_id`` and ``movie_id``."""
    return ratings.filter(col("user_id").isNotNull() & col("movie_id").isNotNull())


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return rows with non-null ids and a finite rating."""
    return filter_ratings_with_ids(ratings).filter(is_finite("rating"))


def filter_timestamped_ratings(ratings: DataFrame) -> DataFrame:
    """Return valid ratings whose ``rated_at`` is in the plausible range for epoch seconds."""
    return filter_valid_ratings(ratings).filter(
        col("rated_at").between(1, MAX_VALID_EPOCH_SECONDS)
    )


def get_rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct ``(user_id, movie_id)`` pairs with a valid rating."""
    return filter_valid_ratings(ratings).select(RATING_KEY_COLUMNS).distinct()


def filter_liked_ratings(ratings: DataFrame) -> DataFrame:
    """Return valid ratings at or above ``LIKE_THRESHOLD``."""
    return filter_valid_ratings(ratings).filter(col("rating") >= LIKE_THRESHOLD)


def get_liked_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct ``(user_id, movie_id)`` pairs where the user has ever liked the movie."""
    return filter_liked_ratings(ratings).select(RATING_KEY_COLUMNS).distinct()


def union_users_and_movies(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Union DataFrames keyed by ``user_id`` and ``movie_id`` into one keyed by ``(kind, entity_id)``."""
    users = users.select(lit(USER).alias("kind"), "*").withColumnRenamed(
        "user_id", "entity_id"
    )
    movies = movies.select(lit(MOVIE).alias("kind"), "*").withColumnRenamed(
        "movie_id", "entity_id"
    )
    return users.unionByName(movies)


def get_latest_per_pair(ratings: DataFrame, *tie_breakers: str) -> DataFrame:
    """Return the latest record for each ``(user_id, movie_id)`` pair.

    Null timestamps sort as oldest. Ties are broken by ``tie_breakers``, then by the higher rating.
    """
    latest = F.max(struct("rated_at", *tie_breakers, "rating")).alias("latest")
    return (
        ratings.groupBy(RATING_KEY_COLUMNS)
        .agg(latest)
        .select(*RATING_KEY_COLUMNS, "latest.*")
    )


def get_current_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating for each user and movie."""
    return get_latest_per_pair(filter_valid_ratings(ratings))


def upsert_ratings(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` and return the latest ratings with their ``origin``. Updates win timestamp ties."""
    candidates = filter_valid_ratings(existing).withColumn("is_delivered", lit(False))
    candidates = candidates.unionByName(updates.withColumn("is_delivered", lit(True)))
    origin = when(col("is_delivered"), "delivered").otherwise("stored").alias("origin")
    return get_latest_per_pair(candidates, "is_delivered").select(
        *RATING_KEY_COLUMNS, "rating", "rated_at", origin
    )


def build_user_profiles(ratings: DataFrame) -> DataFrame:
    """Compute each user's rating and distinct movie counts, mean rating, and first and last rating times."""
    return (
        filter_valid_ratings(ratings)
        .groupBy("user_id")
        .agg(
            count("*").alias("rating_count"),
            count_distinct("movie_id").alias("movie_count"),
            avg("rating").alias("mean_rating"),
            F.min("rated_at").alias("first_rated_at"),
            F.max("rated_at").alias("last_rated_at"),
        )
    )


def rank_top_rated_movies(
    ratings: DataFrame, movies: DataFrame, k: int = 10, prior_weight: int = 10
) -> DataFrame:
    """Return the top ``k`` movies per category by Bayesian average rating.

    Each movie is scored as if it had ``prior_weight`` additional ratings at the global mean.
    """
    by_movie = get_current_ratings(ratings).groupBy("movie_id")
    totals = materialize(
        by_movie.agg(count("*").alias("rater_count"), F.sum("rating").alias("stars")),
        "movie-stars",
    )
    global_mean = totals.agg(F.sum("stars") / F.sum("rater_count")).scalar()
    scored = totals.withColumn(
        "score",
        (col("stars") + global_mean * prior_weight)
        / (col("rater_count") + prior_weight),
    )
    sort_order = [round_for_ties("score").desc(), "movie_id"]
    ranked = top_k_per_group(
        with_movie_details(scored, movies, "category"), ["category"], sort_order, k
    )
    return ranked.select("category", "rank_no", "movie_id", "rater_count", "score")


def compute_category_preferences(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute movie count, mean rating and share per user and category, and flag each user's most rated category."""
    category_stats = (
        with_movie_details(get_current_ratings(ratings), movies, "category")
        .groupBy("user_id", "category")
        .agg(count("*").alias("movie_count"), avg("rating").alias("mean_rating"))
    )
    rank_window = Window.partitionBy("user_id").orderBy(desc("movie_count"), "category")
    user_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return category_stats.withColumns(
        {
            "movie_share": col("movie_count") / F.sum("movie_count").over(user_window),
            "is_favourite": row_number().over(rank_window) == 1,
        }
    )
