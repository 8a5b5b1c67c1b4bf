"""Queries that populate, read and audit the keyed recommendation store."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from marquee.analytics import reco_audit
from marquee.jobs import recommend
from marquee.jobs.nightly import NightlyInputs, SiteTables
from marquee.plans.sql_fragments import CATALOG, VALID_RATINGS
from marquee.sinks.reco_store import CELLS, RecoStore, answer_requests
from marquee.sources.tables import read_table, read_tables, table_path
from marquee.workspace import create_scratch_dir


def recommend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all ratings and store three recommendations, with titles, for each of the first five users."""
    input_paths = table_path(data_dir, "ratings"), table_path(data_dir, "movies")
    recos = recommend.recommend(
        spark,
        create_scratch_dir(spark, "recos"),
        *input_paths,
        user_count=recommend.TRIAL_USERS,
    )
    return recos.select(
        "user_id", "rank_no", "row_key", "movie_id", "movie_title", "predict_rating"
    )


def recommend_all_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert three recommendations per user into the existing store and flag the rows written by this run."""
    store = _load_existing_store(spark, data_dir)
    input_paths = (table_path(data_dir, "ratings"), table_path(data_dir, "movies"))
    run_time = datetime.now(UTC)
    recommend.recommend(spark, store.path, *input_paths, run_time=run_time)
    return store.read().select(
        "row_key", *CELLS, (col("written_at") == run_time).alias("refreshed")
    )


def nightly_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one nightly refresh on the stored tables and return the published recommendations with click totals."""
    site = SiteTables(spark, create_scratch_dir(spark, "site"))
    site.start_from(
        *read_tables(
            spark, data_dir, "movies", "ratings", "stored_totals", "stored_recos"
        )
    )
    inputs = NightlyInputs(
        *read_tables(spark, data_dir, "movie_lines", "rating_lines", "click_log")
    )
    site.refresh(inputs, run_no=1)
    released_tables = site.released()
    totals = released_tables["totals"].select(
        col("movie_id").cast("string"), "total_click"
    )
    return (
        released_tables["recos"]
        .join(totals, "movie_id", "left")
        .fillna(0)
        .select("row_key", *CELLS, "total_click")
    )


def reco_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to all stored recommendations for its user."""
    return answer_requests(
        *read_tables(spark, data_dir, "reco_requests", "stored_recos")
    )


RECO_LOOKUP_SQL = """
SELECT request_id, row_key, user_id, movie_id, movie_title, predict_rating
FROM reco_requests JOIN stored_recos USING (user_id)"""


def reco_user_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the keyed store and look up the user with the most recommendations."""
    rows_per_user = (
        read_table(spark, data_dir, "stored_recos").groupBy("user_id").count()
    )
    top_user = rows_per_user.orderBy(desc("count"), "user_id").first()
    return _load_existing_store(spark, data_dir).lookup(
        top_user.user_id if top_user else None
    )


RECO_USER_LOOKUP_SQL = """
SELECT row_key, user_id, movie_id, movie_title, predict_rating FROM stored_recos
WHERE user_id = (SELECT user_id FROM stored_recos GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)"""


def reco_title_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored movie titles from the catalogue without retraining."""
    return recommend.refresh_titles(
        _load_existing_store(spark, data_dir), read_table(spark, data_dir, "movies")
    )


RECO_TITLE_REFRESH_SQL = f"""
WITH {CATALOG}
SELECT row_key, user_id, r.movie_id, coalesce(title, 'unknown') AS movie_title, predict_rating,
       coalesce(title, 'unknown') <> r.movie_title AS changed
FROM stored_recos r LEFT JOIN catalog c ON r.movie_id = c.movie_id::VARCHAR"""


def reco_store_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete rows superseded by a newer run for the same user and return the remaining rows."""
    store = _load_existing_store(spark, data_dir)
    store.prune()
    return store.read()


RECO_STORE_PRUNE_SQL = """
SELECT row_key, user_id, movie_id, movie_title, predict_rating, make_timestamp(epoch_us(r.written_at)) AS written_at
FROM stored_recos r QUALIFY r.written_at = max(r.written_at) OVER (PARTITION BY user_id)"""


def reco_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily requests by outcome: answered from the store, or the reason for the miss."""
    return reco_audit.count_request_outcomes(
        *read_tables(spark, data_dir, "reco_requests", "stored_recos", "ratings")
    )


RECO_REQUEST_OUTCOMES_SQL = f"""
WITH {VALID_RATINGS}
SELECT make_timestamp(epoch_us(requested_at))::DATE AS request_day,
       CASE WHEN user_id IN (SELECT user_id FROM stored_recos) THEN 'answered'
            WHEN user_id IN (SELECT user_id::VARCHAR FROM usable) THEN 'not_scored'
            WHEN try_cast(user_id AS BIGINT)::VARCHAR = user_id THEN 'no_ratings' ELSE 'malformed' END AS outcome,
       count(*) AS request_count, count(DISTINCT user_id) AS user_count
FROM reco_requests GROUP BY 1, 2"""


def stored_reco_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each past run's hit rate and its counts of recommendations already rated, rated later, and liked."""
    return reco_audit.compute_hit_rates(
        *read_tables(spark, data_dir, "stored_recos", "ratings")
    )


STORED_RECO_HIT_RATE_SQL = f"""
WITH {VALID_RATINGS}, outcomes AS (
    SELECT row_key, written_at, bool_or(rated_at <= epoch(written_at)) AS known, bool_or(rating >= 4) AS liked
    FROM stored_recos s LEFT JOIN (SELECT * FROM usable WHERE rated_at BETWEEN 1 AND 4102444799) r
        ON s.user_id = r.user_id::VARCHAR AND s.movie_id = r.movie_id::VARCHAR
    GROUP BY row_key, written_at)
SELECT make_timestamp(epoch_us(written_at)) AS written_at, count(*) AS reco_count,
       count(*) FILTER (known) AS known_count, count(*) FILTER (NOT known) AS hit_count,
       count(*) FILTER (NOT known AND liked) AS liked_count, hit_count / nullif(reco_count - known_count, 0) AS hit_rate
FROM outcomes GROUP BY 1"""


def stored_reco_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute catalogue coverage and the top movie's share of stored recommendations for each category."""
    recos, movies = read_tables(spark, data_dir, "stored_recos", "movies")
    return reco_audit.compute_category_coverage(recos, movies)


STORED_RECO_COVERAGE_SQL = f"""
WITH {CATALOG}, listed AS (
    SELECT coalesce(category, 'unknown') AS category, c.movie_id, row_key, user_id,
           count(row_key) OVER (PARTITION BY c.movie_id) AS movie_recos
    FROM catalog c LEFT JOIN stored_recos r ON r.movie_id = c.movie_id::VARCHAR)
SELECT category, count(DISTINCT movie_id) AS movie_count,
       count(DISTINCT movie_id) FILTER (movie_recos > 0) AS recommended_movies,
       count(row_key) AS reco_count, count(DISTINCT user_id) AS user_count,
       recommended_movies / movie_count AS coverage, max(movie_recos) / nullif(reco_count, 0) AS top_movie_share
FROM listed GROUP BY category"""


def movie_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate click, rating and recommendation metrics for each movie in the catalogue."""
    tables = read_tables(
        spark, data_dir, "movies", "click_stream", "ratings", "stored_recos"
    )
    return reco_audit.build_movie_scorecard(*tables)


MOVIE_SCORECARD_SQL = f"""
WITH {CATALOG}, {VALID_RATINGS}
SELECT movie_id, coalesce(title, 'unknown') AS title, coalesce(category, 'unknown') AS category,
       (SELECT count(*) FROM click_stream k WHERE k.movie_id = c.movie_id) AS click_count,
       (SELECT count(*) FROM usable u WHERE u.movie_id = c.movie_id) AS rating_count,
       (SELECT avg(rating) FROM usable u WHERE u.movie_id = c.movie_id) AS mean_rating,
       (SELECT count(*) FROM stored_recos r WHERE r.movie_id = c.movie_id::VARCHAR) AS reco_count
FROM catalog c"""


def _load_existing_store(spark: SparkSession, data_dir: str) -> RecoStore:
    store = RecoStore(spark, create_scratch_dir(spark, "recos"))
    store.start_from(read_table(spark, data_dir, "stored_recos"))
    return store
