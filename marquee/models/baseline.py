"""Baseline predictor that models a rating as the global mean plus a user bias and a movie bias."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from marquee.analytics.ratings import (
    RATING_KEY_COLUMNS,
    filter_valid_ratings,
    union_users_and_movies,
)
from marquee.operators.bipartite import bipartite_graph, is_checkpoint_due
from marquee.workspace import materialize


def fit_baselines(
    ratings: DataFrame, iterations: int = 10, damping: int = 10
) -> DataFrame:
    """Alternately fit movie and user biases, and return ``(kind, entity_id, rating_count, baseline)``.

    ``damping`` is added to each count, which shrinks the bias towards zero for users and movies with few ratings.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    with bipartite_graph(
        filter_valid_ratings(ratings).select(*RATING_KEY_COLUMNS, "rating"),
        "user_id",
        "movie_id",
    ) as graph:
        mean = graph.edges.agg(F.sum("rating") / F.sum("weight")).first()[0]
        residual = col("rating") - col("weight") * (col("offset") + mean)
        bias_aggs = F.sum("weight").alias("rating_count"), (
            F.sum(residual) / (F.sum("weight") + damping)
        ).alias("offset")
        with_user_biases = graph.edges.withColumn("offset", lit(0.0))
        for iteration in range(1, iterations + 1):
            movies = with_user_biases.groupBy("movie_id").agg(*bias_aggs)
            if is_checkpoint_due(iteration, iterations):
                movies = materialize(movies, "movie-offsets")
            users = (
                graph.with_small_values(movies.drop("rating_count"))
                .groupBy("user_id")
                .agg(*bias_aggs)
            )
            with_user_biases = graph.with_large_values(users.drop("rating_count"))
        users = materialize(users, "user-offsets")
    return (
        union_users_and_movies(users, movies)
        .withColumn("baseline", col("offset") + mean)
        .drop("offset")
    )
