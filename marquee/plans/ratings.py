"""Rating history queries that do not require a factor model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.analytics import audiences, ratings
from marquee.jobs.loads import load_rating_lines
from marquee.jobs.merges import RatingsTable
from marquee.jobs.reports import AudienceTable
from marquee.models.baseline import fit_baselines
from marquee.models.segments import cluster_users_by_taste
from marquee.plans.sql_fragments import (
    CATALOG,
    LATEST_RATINGS,
    PARSED_RATINGS,
    VALID_RATINGS,
)
from marquee.sources.csv_lines import RATING_COLUMNS
from marquee.sources.tables import read_table, read_tables
from marquee.workspace import create_scratch_dir


def ratings_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the user, movie and rating columns and drop incomplete rows."""
    return ratings.filter_complete_ratings(read_table(spark, data_dir, "ratings"))


RATINGS_CLEAN_SQL = """
SELECT user_id, movie_id, rating FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND NOT isnan(rating)
"""


def ratings_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw rating CSV lines and read the written records back with their parse status."""
    load_result = load_rating_lines(
        read_table(spark, data_dir, "rating_lines"),
        create_scratch_dir(spark, "rating-load"),
    )
    return load_result.lines.select("line_id", "status", *RATING_COLUMNS)


RATINGS_CSV_LOAD_SQL = f"""
WITH {PARSED_RATINGS} SELECT line_id, status, user_id, movie_id, rating, rated_at FROM parsed_ratings"""


def ratings_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming rating lines into the history, keeping the latest rating per user and movie."""
    table = RatingsTable(spark, create_scratch_dir(spark, "ratings"))
    return table.merge_lines(*read_tables(spark, data_dir, "rating_lines", "ratings"))


RATINGS_MERGE_SQL = f"""
WITH {VALID_RATINGS}, {PARSED_RATINGS}
SELECT * FROM (
    SELECT user_id, movie_id, rating, rated_at, 'stored' AS origin FROM usable
    UNION ALL SELECT user_id, movie_id, rating, rated_at, 'delivered' FROM parsed_ratings WHERE status = 'ok')
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, origin, rating DESC) = 1"""


def user_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise rating activity and mean rating for each user eligible for recommendations."""
    return ratings.build_user_profiles(read_table(spark, data_dir, "ratings"))


USER_RATING_PROFILE_SQL = f"""
WITH {VALID_RATINGS}
SELECT user_id, count(*) AS rating_count, count(DISTINCT movie_id) AS movie_count, avg(rating) AS mean_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM usable GROUP BY user_id"""


def top_rated_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten movies per category by Bayesian average, so movies with few ratings do not dominate."""
    return ratings.rank_top_rated_movies(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


TOP_RATED_BY_CATEGORY_SQL = f"""
WITH {LATEST_RATINGS}, {CATALOG}, scored AS (
    SELECT coalesce(category, 'unknown') AS category, movie_id, count(*) AS rater_count,
           (sum(rating) + 10 * (SELECT avg(rating) FROM latest)) / (count(*) + 10) AS score
    FROM latest LEFT JOIN catalog USING (movie_id) GROUP BY 1, 2)
SELECT category, row_number() OVER (PARTITION BY category ORDER BY round(score, 9) DESC, movie_id)::INTEGER AS rank_no,
       movie_id, rater_count, score
FROM scored QUALIFY rank_no <= 10"""


def user_category_taste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's category preferences and flag their most-rated category."""
    return ratings.compute_category_preferences(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


USER_CATEGORY_TASTE_SQL = f"""
WITH {LATEST_RATINGS}, {CATALOG}
SELECT *, movie_count / sum(movie_count) OVER (PARTITION BY user_id) AS movie_share,
       row_number() OVER (PARTITION BY user_id ORDER BY movie_count DESC, category) = 1 AS is_favourite
FROM (SELECT user_id, coalesce(category, 'unknown') AS category, count(*) AS movie_count, avg(rating) AS mean_rating
      FROM latest LEFT JOIN catalog USING (movie_id) GROUP BY 1, 2)"""


def user_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into eight segments by the category distribution of their ratings."""
    return cluster_users_by_taste(*read_tables(spark, data_dir, "ratings", "movies"))


def approx_audience_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's distinct raters per month and overall, from stored monthly sketches."""
    table = AudienceTable(spark, create_scratch_dir(spark, "audiences"))
    table.summarise(*read_tables(spark, data_dir, "ratings", "movies"))
    sketches = table.read()
    return audiences.estimate_monthly_audiences(sketches).union(
        audiences.estimate_combined_audiences(sketches, "all")
    )


def rating_bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit user and movie bias terms to separate rating tendencies from movie quality."""
    return fit_baselines(read_table(spark, data_dir, "ratings"))


_BIAS_ITERATIONS_SQL = ", ".join(
    f"""{entity}_{step} AS MATERIALIZED (
    SELECT {entity}_id, count(*) AS n, sum(centred - bias) / (count(*) + 10) AS bias
    FROM deviations JOIN {fixed_entity}_{step - lag} USING ({fixed_entity}_id) GROUP BY {entity}_id)"""
    for step in range(1, 11)
    for entity, fixed_entity, lag in (("movie", "user", 1), ("user", "movie", 0))
)

RATING_BIAS_BASELINE_SQL = f"""
WITH {VALID_RATINGS}, deviations AS MATERIALIZED (SELECT *, rating - avg(rating) OVER () AS centred FROM usable),
user_0 AS (SELECT DISTINCT user_id, 0::DOUBLE AS bias FROM usable), {_BIAS_ITERATIONS_SQL}
SELECT kind, entity_id, n AS rating_count, bias + (SELECT avg(rating) FROM usable) AS baseline
FROM (SELECT 'user' AS kind, user_id AS entity_id, n, bias FROM user_10 UNION ALL SELECT 'movie', * FROM movie_10)"""
