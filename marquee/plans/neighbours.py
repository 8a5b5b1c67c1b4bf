"""Queries for neighbourhood-based collaborative filtering, association rules and the user-movie rating graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.analytics import neighbours, rating_graph
from marquee.plans.sql_fragments import VALID_RATINGS
from marquee.sources.tables import read_table, read_tables

_RATED = f"{VALID_RATINGS}, rated AS MATERIALIZED (SELECT DISTINCT user_id, movie_id FROM usable)"
_LIKES = f"{VALID_RATINGS}, likes AS MATERIALIZED (SELECT DISTINCT user_id, movie_id FROM usable WHERE rating >= 4)"


def similar_movies_by_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's ten nearest neighbours by cosine similarity of their rater sets."""
    return neighbours.similar_movies(read_table(spark, data_dir, "ratings"))


SIMILAR_MOVIES_BY_RATERS_SQL = f"""
WITH {_RATED}, sized AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS raters FROM rated)
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, similar_id)::INTEGER AS rank_no,
       similar_id, common_raters, similarity
FROM (SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS common_raters,
             count(*) / sqrt(a.raters * b.raters) AS similarity
      FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
      GROUP BY a.movie_id, b.movie_id, a.raters, b.raters HAVING count(*) >= 3)
QUALIFY rank_no <= 10"""


def neighbour_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three unrated movies per user using item-based collaborative filtering."""
    return neighbours.recommend_from_neighbours(read_table(spark, data_dir, "ratings"))


NEIGHBOUR_RECOMMENDATIONS_SQL = f"""
WITH {_RATED}, candidates AS (
    SELECT user_id, similar_id AS movie_id, sum(similarity) AS score, count(*) AS source_count
    FROM rated JOIN ({SIMILAR_MOVIES_BY_RATERS_SQL}) USING (movie_id) GROUP BY user_id, similar_id)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id)::INTEGER AS rank_no,
       movie_id, score, source_count
FROM candidates ANTI JOIN rated USING (user_id, movie_id) QUALIFY rank_no <= 3"""


def also_liked_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules over liked movies, with one or two movies in the antecedent."""
    return neighbours.mine_association_rules(read_table(spark, data_dir, "ratings"))


ALSO_LIKED_RULES_SQL = f"""
WITH {_LIKES}, everyone AS (SELECT count(DISTINCT user_id) AS n FROM likes), leads AS (
    SELECT *, count(*) OVER (PARTITION BY first_id, second_id) AS lead_count
    FROM (SELECT user_id, movie_id AS first_id, NULL::BIGINT AS second_id FROM likes
          UNION ALL SELECT a.user_id, a.movie_id, b.movie_id
          FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id < b.movie_id)
    QUALIFY lead_count >= 5 AND lead_count * 200 >= (SELECT n FROM everyone)),
outcomes AS (SELECT user_id, movie_id AS then_id, count(*) OVER (PARTITION BY movie_id) AS then_count FROM likes)
SELECT first_id, second_id, then_id, count(*) AS user_count, count(*) / lead_count AS confidence,
       count(*) / lead_count * (SELECT n FROM everyone) / then_count AS lift
FROM leads JOIN outcomes USING (user_id) WHERE then_id <> first_id AND then_id IS DISTINCT FROM second_id
GROUP BY first_id, second_id, then_id, lead_count, then_count
HAVING count(*) >= 5 AND count(*) * 200 >= (SELECT n FROM everyone) AND count(*) * 4 >= lead_count"""


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs who rated mostly the same movies, suggesting similar preferences or duplicate accounts."""
    return neighbours.find_similar_users(read_table(spark, data_dir, "ratings"))


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the rating graph; scores across components are not meaningful."""
    return rating_graph.find_connected_components(
        read_table(spark, data_dir, "ratings")
    )


def movie_walk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run personalised PageRank seeded by click counts to find what fans of popular movies also like."""
    return rating_graph.compute_personalised_pagerank(
        *read_tables(spark, data_dir, "ratings", "click_stream")
    )


_WALK_ITERATIONS_SQL = ", ".join(
    f"""scores_{step} AS MATERIALIZED (
    SELECT movie_id, start_share, 0.85 * sum(received / liked) + 0.15 * start_share AS score
    FROM (SELECT user_id, sum(score / fans) AS received FROM links JOIN scores_{step - 1} USING (movie_id) GROUP BY 1)
    JOIN links USING (user_id) JOIN scores_0 USING (movie_id) GROUP BY movie_id, start_share)"""
    for step in range(1, 11)
)

MOVIE_WALK_RANK_SQL = f"""
WITH {_LIKES}, links AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS fans, count(*) OVER (PARTITION BY user_id) AS liked FROM likes),
scores_0 AS MATERIALIZED (
    SELECT movie_id, (count(click_id) + 1) / sum(count(click_id) + 1) OVER () AS start_share, start_share AS score
    FROM (SELECT DISTINCT movie_id FROM likes) LEFT JOIN click_stream USING (movie_id) GROUP BY movie_id),
{_WALK_ITERATIONS_SQL}
SELECT * FROM scores_10"""
