"""Alternating least squares (ALS) training, using the same algorithm at every data size.

The same ratings and settings produce the same model on any cluster, up to floating-point rounding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit, when

from marquee.analytics.ratings import (
    MOVIE,
    RATING_KEY_COLUMNS,
    USER,
    filter_ratings_with_ids,
    filter_valid_ratings,
    union_users_and_movies,
)
from marquee.models.factors import FactorModel, ALSSettings, with_vectors
from marquee.operators.factorisation import BlockedEdges, Objective
from marquee.operators.least_squares import outer_product_sums, solve_per_key
from marquee.operators.vector_search import Vectors
from marquee.workspace import materialize


def train(ratings: DataFrame, settings: ALSSettings = ALSSettings()) -> FactorModel:
    """Fit a model to the valid rows of ``ratings``, without deduplicating repeated ratings.

    An implicit model is trained instead on how often each user rated each movie, ignoring the rating values.
    Ratings large enough to overflow a float vector raise an error.
    """
    if settings.implicit:
        ratings = (
            filter_ratings_with_ids(ratings)
            .groupBy(RATING_KEY_COLUMNS)
            .agg(count("*").cast("double").alias("rating"))
        )
    return TrainingSet(ratings).fit(settings)


def solve_factors(
    ratings: DataFrame, key: str, fixed_factors: Vectors, settings: ALSSettings
) -> DataFrame:
    """Return ``(id, row_count, vector)`` with the least-squares vector for each ``key``, given ``fixed_factors``.

    Ratings with no matching vector in ``fixed_factors`` are dropped.
    """
    (fixed_key,) = set(RATING_KEY_COLUMNS) - {key}
    weight = lit(1)
    target = col("rating")
    shared_gram = None
    if settings.implicit:
        weight, target = target, target + 1
        shared_gram = list(
            fixed_factors.rows.agg(*outer_product_sums(settings.rank, lit(1.0))).first()
        )
    joined = with_vectors(ratings, fixed_key, fixed_factors, settings.rank).select(
        key, lit(1), weight, target, "vector"
    )
    observations = joined.toDF("id", "row_count", "weight", "target", "vector")
    return solve_per_key(
        observations, settings.rank, settings.regularisation, shared_gram
    )


class TrainingSet:
    """Ratings that are read and partitioned into blocks once, then reused across fits."""

    def __init__(self, ratings: DataFrame) -> None:
        self._ratings = filter_valid_ratings(ratings).select(
            *RATING_KEY_COLUMNS, "rating"
        )
        self._edges = BlockedEdges(self._ratings)

    def fit(self, settings: ALSSettings = ALSSettings()) -> FactorModel:
        """Fit an ALS model. With no ratings, the model is empty and produces no recommendations."""
        objective = Objective(
            settings.rank, settings.regularisation, settings.implicit, settings.seed
        )
        vectors = self._edges.factorise(objective, settings.iterations)
        return _build_model(
            vectors.withColumn("is_left", when(col("is_left"), USER).otherwise(MOVIE)),
            settings,
        )

    def by_popularity(self) -> FactorModel:
        """Build a popularity baseline that needs no fitting: each movie's score is its rating count, for every user."""
        counts = union_users_and_movies(
            *(self._ratings.groupBy(key).count() for key in RATING_KEY_COLUMNS)
        )
        weight = when(col("kind") == MOVIE, col("count")).otherwise(1).cast("float")
        return _build_model(
            materialize(counts.withColumn("factors", array(weight)), "factors"),
            ALSSettings(rank=1),
        )


def _build_model(vectors: DataFrame, settings: ALSSettings) -> FactorModel:
    factors = vectors.toDF("kind", "entity_id", "rating_count", "factors")
    sizes = factors.agg(
        *(count_if(col("kind") == kind) for kind in (USER, MOVIE))
    ).first()
    return FactorModel(factors, settings, *sizes)
