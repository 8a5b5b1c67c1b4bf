"""Data quality checks to run on the input tables before downstream jobs."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnan, lit, when

from marquee.analytics.catalog import deduplicate_movies
from marquee.sources.csv_lines import STATUS_BAD_FIELDS, STATUS_OK


def build_quality_report(
    movies: DataFrame, ratings: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Return one row per table with counts of incomplete, duplicate and unmatched rows."""
    reports = [
        _build_table_report("movies", movies, ["movie_id"], movies),
        _build_table_report("ratings", ratings, ["user_id", "movie_id"], movies),
        _build_table_report("click_stream", clicks, ["click_id"], movies),
    ]
    return reduce(DataFrame.unionByName, reports)


def find_untitled_movies(
    clicks: DataFrame, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Find clicked or rated movies that have no title, with the reason and the affected row counts."""
    events = clicks.select("movie_id", lit(True).alias("is_click")).union(
        ratings.select("movie_id", lit(False))
    )
    event_counts = (
        events.filter(col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(
            count_if("is_click").alias("click_rows"),
            count_if(~col("is_click")).alias("rating_rows"),
        )
    )
    catalog = deduplicate_movies(movies).withColumn("reason", lit("no_title"))
    return (
        event_counts.join(catalog, "movie_id", "left")
        .filter(col("title").isNull())
        .select(
            "movie_id",
            coalesce("reason", lit("not_listed")).alias("reason"),
            "click_rows",
            "rating_rows",
        )
    )


def count_rejections_per_file(parsed_lines: DataFrame) -> DataFrame:
    """Count malformed lines and lines with invalid values per file, and report the first rejected line."""
    is_rejected = col("status") != STATUS_OK
    is_malformed = col("status") == STATUS_BAD_FIELDS
    return parsed_lines.groupBy("file_name").agg(
        count("*").alias("line_count"),
        count_if(is_malformed).alias("malformed_lines"),
        count_if(is_rejected & ~is_malformed).alias("bad_value_lines"),
        (count_if(is_rejected) / count("*")).alias("rejected_share"),
        F.min(when(is_rejected, col("line_id"))).alias("first_rejected_line"),
    )


def _build_table_report(
    table_name: str, df: DataFrame, key_cols: Sequence[str], movies: DataFrame
) -> DataFrame:
    """Compute a table's quality metrics by aggregating per distinct row, then per key, then overall.

    Rows are pre-aggregated by movie before the anti join with the catalog.
    """
    missing_checks = [col(column).isNull() for column in df.columns]
    missing_checks += [
        isnan(column) for column, dtype in df.dtypes if dtype == "double"
    ]
    has_key = reduce(operator.and_, (col(column).isNotNull() for column in key_cols))
    counts_by_movie = df.filter(col("movie_id").isNotNull()).groupBy("movie_id").count()
    unmatched_count = (
        counts_by_movie.join(movies, "movie_id", "left_anti")
        .agg(_sum_or_zero("count"))
        .scalar()
    )
    row_count = col("copies")
    return (
        df.groupBy(df.columns)
        .agg(count("*").alias("copies"))
        .groupBy(*key_cols)
        .agg(
            F.sum(row_count).alias("copies"),
            F.sum(when(reduce(operator.or_, missing_checks), row_count)).alias(
                "incomplete"
            ),
            count("*").alias("variants"),
        )
        .agg(
            lit(table_name).alias("table_name"),
            _sum_or_zero(row_count).alias("row_count"),
            _sum_or_zero("incomplete").alias("incomplete_rows"),
            _sum_or_zero(row_count - col("variants")).alias("repeated_rows"),
            _sum_or_zero(when(has_key, row_count - 1)).alias("repeated_keys"),
        )
        .withColumn("unknown_movie_rows", unmatched_count)
    )


def _sum_or_zero(column: Column | str) -> Column:
    return coalesce(F.sum(column), lit(0))
