"""Graph algorithms on the bipartite user-movie rating graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when, zeroifnull

from marquee.analytics.clicks import count_clicks_by_movie
from marquee.analytics.ratings import (
    MOVIE,
    RATING_KEY_COLUMNS,
    USER,
    filter_liked_ratings,
    filter_valid_ratings,
    union_users_and_movies,
)
from marquee.operators.bipartite import bipartite_graph, is_checkpoint_due
from marquee.operators.components import connected_components
from marquee.operators.joins import NARROW_ROW_BYTES, lookup
from marquee.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)


def find_connected_components(ratings: DataFrame) -> DataFrame:
    """Return each user and movie with its component's id (the minimum user id) and size."""
    edges = filter_valid_ratings(ratings).select(RATING_KEY_COLUMNS)
    # Contract each user into one of their movies (the anchor) up front, leaving a much smaller movie-only graph.
    anchors, n_users = materialize_with_count(
        edges.groupBy("user_id").agg(F.min("movie_id").alias("node")), "home-movies"
    )
    movie_edges = lookup(edges, anchors, "user_id", n_users * NARROW_ROW_BYTES).select(
        "node", "movie_id"
    )
    labels, n_movies = materialize_with_count(
        connected_components(movie_edges), "labels"
    )
    labelled_users = lookup(anchors, labels, "node", n_movies * NARROW_ROW_BYTES).drop(
        "node"
    )
    vertices = union_users_and_movies(
        labelled_users, labels.withColumnRenamed("node", "movie_id")
    )
    component_stats = vertices.groupBy("label").agg(
        F.min(when(col("kind") == USER, col("entity_id"))).alias("component_id"),
        count_if(col("kind") == USER).alias("user_count"),
        count_if(col("kind") == MOVIE).alias("movie_count"),
    )
    return lookup(vertices, component_stats, "label", n_movies * NARROW_ROW_BYTES).drop(
        "label"
    )


def compute_personalised_pagerank(
    ratings: DataFrame, clicks: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Run personalised PageRank over likes (movie to user to movie), with restarts weighted by click count.

    Click counts use add-one smoothing so that unclicked movies have a non-zero restart probability.
    """
    with bipartite_graph(
        filter_liked_ratings(ratings).select(RATING_KEY_COLUMNS), "user_id", "movie_id"
    ) as graph:
        movies = _compute_restart_probabilities(graph.edges, clicks)
        # Sum the restart terms together with the rank contributions to avoid a join in each iteration.
        restarts = movies.withColumn("flow", (1 - damping) * col("start_share"))
        agg_exprs = [
            F.sum("flow").alias("score"),
            *(F.max(name).alias(name) for name in ("fans", "start_share")),
        ]
        movie_contrib = (col("score") / col("fans")).alias("flow")
        user_contrib = (damping * avg("flow")).alias("flow")
        scores = movies.withColumn("score", col("start_share"))
        for iteration in range(1, iterations + 1):
            user_values = (
                graph.with_small_values(scores.select("movie_id", movie_contrib))
                .groupBy("user_id")
                .agg(user_contrib)
            )
            contributions = graph.with_large_values(user_values).unionByName(
                restarts, allowMissingColumns=True
            )
            scores = contributions.groupBy("movie_id").agg(*agg_exprs)
            if is_checkpoint_due(iteration, iterations):
                scores = materialize(scores, "walk-scores")
    return scores.select("movie_id", "start_share", "score")


def _compute_restart_probabilities(likes: DataFrame, clicks: DataFrame) -> DataFrame:
    movies, metrics = materialize_with_metrics(
        likes.groupBy("movie_id")
        .agg(count("*").alias("fans"))
        .join(count_clicks_by_movie(clicks), "movie_id", "left")
        .select("movie_id", "fans", (zeroifnull("click_count") + 1).alias("clicks")),
        "liked-movies",
        clicks=F.sum("clicks"),
    )
    return movies.select(
        "movie_id", "fans", (col("clicks") / metrics["clicks"]).alias("start_share")
    )
