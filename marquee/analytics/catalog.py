"""Movie catalog counts, filters, deduplication, lookups and upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    explode,
    lower,
    max_by,
    min_by,
    split,
    struct,
    transform,
    trim,
    when,
)

from marquee.operators.joins import lookup, measure_bytes

# Placeholder for a missing title or category, and the default category to filter on.
UNKNOWN = "unknown"
FEATURED_CATEGORY = "Sci-Fi"


def category_counts(movies: DataFrame) -> DataFrame:
    """Count catalog rows per category. Null categories form their own group."""
    return movies.groupBy("category").agg(count("*").alias("movie_count"))


def category_members(movies: DataFrame, category: str = FEATURED_CATEGORY) -> DataFrame:
    """Return the catalog rows that match ``category`` exactly."""
    return movies.filter(col("category") == category).select(
        "movie_id", "title", "category"
    )


def count_genre_variants(movies: DataFrame) -> DataFrame:
    """Count rows and spellings per genre, and the rows that a filter on its most common spelling would miss.

    Category values may differ in case or padding, or list several genres separated by ``|``.
    """
    genres = transform(split("category", r"\|"), lambda genre: lower(trim(genre)))
    movie_count = col("movie_count")
    return (
        category_counts(movies)
        .withColumn("genre", explode(array_distinct(array_remove(genres, ""))))
        .groupBy("genre")
        .agg(
            F.sum(movie_count).alias("movie_count"),
            count("*").alias("spelling_count"),
            min_by("category", struct(-movie_count, "category")).alias(
                "usual_category"
            ),
            (F.sum(movie_count) - F.max(movie_count)).alias("missed_movies"),
        )
    )


def deduplicate_movies(movies: DataFrame) -> DataFrame:
    """Return one row per non-null ``movie_id``, taking the minimum title and category independently."""
    valid_movies = movies.filter(col("movie_id").isNotNull())
    return valid_movies.groupBy("movie_id").agg(
        F.min("title").alias("title"), F.min("category").alias("category")
    )


def with_movie_details(
    df: DataFrame, movies: DataFrame, *detail_cols: str
) -> DataFrame:
    """Left join ``title``, ``category`` or both on ``movie_id``.

    The row count is preserved, and missing values are filled with ``unknown``.
    """
    columns = ["movie_id", *detail_cols]
    catalog = deduplicate_movies(movies).select(columns)
    size_bytes = measure_bytes(movies.select(columns))
    return lookup(df, catalog, "movie_id", size_bytes, "left", costly_rows=True).fillna(
        UNKNOWN, list(detail_cols)
    )


def upsert_catalog(
    movies: DataFrame, updates: DataFrame, order_cols: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Upsert ``updates`` into the catalog and return one row per movie with the ``action`` taken.

    Each movie's latest update by ``order_cols`` replaces the entire existing record.
    """
    latest_record = max_by(struct("title", "category"), struct(*order_cols))
    incoming = updates.groupBy("movie_id").agg(latest_record.alias("new"))
    existing = deduplicate_movies(movies).select(
        "movie_id", struct("title", "category").alias("old")
    )
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "kept")
        .otherwise("replaced")
    )
    return (
        existing.join(incoming, "movie_id", "full")
        .withColumn("winner", coalesce("new", "old"))
        .select("movie_id", "winner.*", action.alias("action"))
    )
