"""Catalog and input data quality queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marquee.analytics import catalog, quality
from marquee.jobs.explore import explore_lines
from marquee.jobs.loads import load_movie_lines
from marquee.jobs.merges import CatalogTable
from marquee.plans.sql_fragments import CATALOG, PARSED_MOVIES, PARSED_RATINGS
from marquee.sources.csv_lines import (
    MOVIE_COLUMNS,
    parse_movie_lines,
    parse_rating_lines,
)
from marquee.sources.tables import read_table, read_tables
from marquee.workspace import create_scratch_dir


def catalog_explore_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid catalog input lines by category and register them as the SQL view ``catalog``."""
    return explore_lines(read_table(spark, data_dir, "movie_lines")).counts


CATALOG_EXPLORE_JOB_SQL = f"""
WITH {PARSED_MOVIES}
SELECT category, count(*) AS movie_count FROM parsed_movies WHERE status = 'ok' GROUP BY category"""


def catalog_explore_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the first ten valid catalog input lines and all valid science-fiction lines."""
    result = explore_lines(read_table(spark, data_dir, "movie_lines"))
    return result.preview.select(lit("preview").alias("section"), "*").union(
        result.members.select(lit("sci_fi"), "*")
    )


CATALOG_EXPLORE_LISTING_SQL = f"""
WITH {PARSED_MOVIES}, good AS (SELECT line_id, movie_id, title, category FROM parsed_movies WHERE status = 'ok')
(SELECT 'preview' AS section, * FROM good ORDER BY line_id LIMIT 10)
UNION ALL SELECT 'sci_fi', * FROM good WHERE category = 'Sci-Fi'"""


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored catalog's rows by category."""
    return catalog.category_counts(read_table(spark, data_dir, "movies"))


CATEGORY_COUNTS_SQL = (
    "SELECT category, count(*) AS movie_count FROM movies GROUP BY category"
)


def category_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the catalog's science-fiction rows."""
    return catalog.category_members(read_table(spark, data_dir, "movies"))


CATEGORY_MEMBERS_SQL = (
    "SELECT movie_id, title, category FROM movies WHERE category = 'Sci-Fi'"
)


def genre_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalog rows per genre across spelling variants, to show what an exact category filter misses."""
    return catalog.count_genre_variants(read_table(spark, data_dir, "movies"))


GENRE_SPELLINGS_SQL = f"""
WITH named AS (
    SELECT DISTINCT lower(trim(unnest(string_split(category, '|')), ' ')) AS genre, category, movie_count AS n
    FROM ({CATEGORY_COUNTS_SQL}))
SELECT genre, sum(n)::BIGINT AS movie_count, count(*) AS spelling_count,
       first(category ORDER BY n DESC, category) AS usual_category, (sum(n) - max(n))::BIGINT AS missed_movies
FROM named WHERE genre <> '' GROUP BY genre"""


def catalog_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog input lines and return each with its status, read back from the written output."""
    loaded = load_movie_lines(
        read_table(spark, data_dir, "movie_lines"),
        create_scratch_dir(spark, "movie-load"),
    )
    return loaded.lines.select("line_id", "status", *MOVIE_COLUMNS)


CATALOG_CSV_LOAD_SQL = f"WITH {PARSED_MOVIES} SELECT line_id, status, movie_id, title, category FROM parsed_movies"


def catalog_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the input lines into the catalog and return the merge action for each movie."""
    table = CatalogTable(spark, create_scratch_dir(spark, "catalog"))
    return table.merge_lines(*read_tables(spark, data_dir, "movie_lines", "movies"))


CATALOG_MERGE_SQL = f"""
WITH {CATALOG}, {PARSED_MOVIES}, delivered AS (
    SELECT * FROM parsed_movies WHERE status = 'ok' QUALIFY line_id = max(line_id) OVER (PARTITION BY movie_id))
SELECT movie_id, title, category, if(movie_id IN (SELECT movie_id FROM catalog), 'replaced', 'inserted') AS action
FROM delivered
UNION ALL SELECT movie_id, title, category, 'kept' FROM catalog ANTI JOIN delivered USING (movie_id)"""


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, duplicate and unmatched rows in the catalog, ratings and clicks."""
    return quality.build_quality_report(
        *read_tables(spark, data_dir, "movies", "ratings", "click_stream")
    )


_TABLE_QUALITY_SQL = """
SELECT '{table}' AS table_name, count(*) AS row_count, count(*) FILTER ({gap}) AS incomplete_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
       count({key}) - count(DISTINCT {key}) AS repeated_keys,
       (SELECT count(movie_id) FROM {table} t ANTI JOIN movies USING (movie_id)) AS unknown_movie_rows
FROM {table}"""

INPUT_QUALITY_REPORT_SQL = " UNION ALL ".join(
    [
        _TABLE_QUALITY_SQL.format(
            table="movies",
            key="movie_id",
            gap="movie_id IS NULL OR title IS NULL OR category IS NULL",
        ),
        _TABLE_QUALITY_SQL.format(
            table="ratings",
            key="user_id || '/' || movie_id",
            gap="user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR isnan(rating) OR rated_at IS NULL",
        ),
        _TABLE_QUALITY_SQL.format(
            table="click_stream",
            key="click_id",
            gap="movie_id IS NULL OR event_time IS NULL",
        ),
    ]
)


def delivery_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected lines in each catalog and rating input file, to detect broken exports."""
    movies = quality.count_rejections_per_file(
        parse_movie_lines(read_table(spark, data_dir, "movie_lines"))
    )
    ratings = quality.count_rejections_per_file(
        parse_rating_lines(read_table(spark, data_dir, "rating_lines"))
    )
    return movies.select(lit("movies").alias("kind"), "*").union(
        ratings.select(lit("ratings"), "*")
    )


DELIVERY_REJECTIONS_SQL = f"""
WITH {PARSED_MOVIES}, {PARSED_RATINGS}
SELECT kind, file_name, count(*) AS line_count, count(*) FILTER (status = 'bad_fields') AS malformed_lines,
       count(*) FILTER (status IN ('bad_id', 'incomplete')) AS bad_value_lines,
       (malformed_lines + bad_value_lines) / line_count AS rejected_share,
       min(line_id) FILTER (status <> 'ok') AS first_rejected_line
FROM (SELECT 'movies' AS kind, file_name, line_id, status FROM parsed_movies JOIN movie_lines USING (line_id)
      UNION ALL SELECT 'ratings', file_name, line_id, status FROM parsed_ratings JOIN rating_lines USING (line_id))
GROUP BY kind, file_name"""


def unknown_movie_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List clicked or rated movies that have no title, with their click and rating counts."""
    return quality.find_untitled_movies(
        *read_tables(spark, data_dir, "click_stream", "ratings", "movies")
    )


UNKNOWN_MOVIE_IDS_SQL = f"""
WITH {CATALOG}
SELECT movie_id, if(movie_id IN (SELECT movie_id FROM catalog), 'no_title', 'not_listed') AS reason,
       count(*) FILTER (clicked) AS click_rows, count(*) FILTER (NOT clicked) AS rating_rows
FROM (SELECT movie_id, true AS clicked FROM click_stream UNION ALL SELECT movie_id, false FROM ratings)
WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM catalog WHERE title IS NOT NULL)
GROUP BY movie_id"""
