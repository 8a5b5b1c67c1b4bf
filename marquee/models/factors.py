"""A fitted matrix factorisation: a vector per user and per movie, whose dot product predicts a rating."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, fields
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col

from marquee.analytics.ratings import MOVIE, RATING_KEY_COLUMNS, USER
from marquee.functions.numeric import dot_product
from marquee.operators.joins import NARROW_ROW_BYTES, lookup
from marquee.operators.tiling import explode_buckets
from marquee.operators.vector_search import Vectors, find_top_k_matches
from marquee.sinks.journal import BatchMark
from marquee.sinks.versioned import VersionedTable

FACTOR_SCHEMA = (
    "kind string, entity_id bigint, rating_count bigint, factors array<float>"
)

# Default number of movies to recommend to each user.
RECOMMENDATIONS_PER_USER = 3

# Storage overhead of each vector in a nested array, excluding its elements.
_NESTED_ARRAY_OVERHEAD_BYTES = 24


@dataclass(frozen=True)
class ALSSettings:
    """Hyperparameters for alternating least squares (ALS) training."""

    rank: int = 10
    iterations: int = 10
    regularisation: float = 0.01
    """L2 strength per rating: a vector's penalty is this value times its rating count times its squared norm."""
    implicit: bool = False
    """Treat values as implicit feedback (interaction strength) rather than explicit star ratings."""
    seed: int = 42

    def __post_init__(self) -> None:
        if self.rank < 1 or self.iterations < 1 or self.regularisation <= 0:
            raise ValueError(
                f"rank, iterations and regularisation must be positive: {self}"
            )


@dataclass(frozen=True)
class FactorModel:
    """Latent factors (``FACTOR_SCHEMA``) keyed by the original 64-bit ids and never collected to the driver."""

    factors: DataFrame
    settings: ALSSettings
    user_count: int
    movie_count: int

    @property
    def users(self) -> Vectors:
        """The user factor vectors."""
        return self._vectors(USER, self.user_count)

    @property
    def movies(self) -> Vectors:
        """The movie factor vectors."""
        return self._vectors(MOVIE, self.movie_count)

    def predict(self, pairs: DataFrame, drop_unknown: bool = True) -> DataFrame:
        """Add ``prediction``. Rows with an unknown user or movie are dropped if ``drop_unknown``, else get a null."""
        rank = self.settings.rank
        how = "inner" if drop_unknown else "left"
        joined = _with_user_and_movie_vectors(
            pairs, self.users, self.movies, vector_bytes(rank), how
        )
        return joined.select(*pairs.columns, _prediction_column(rank))

    def recommend(
        self,
        k: int = RECOMMENDATIONS_PER_USER,
        users: Vectors | None = None,
        movies: Vectors | None = None,
        seen: DataFrame | None = None,
    ) -> DataFrame:
        """Return the exact top ``k`` of ``movies`` for each of ``users`` as ``(user_id, rank_no, movie_id, score)``.

        Defaults to all users and movies in the model. Rated movies stay eligible unless they are in ``seen``.
        """
        excluded = (
            None
            if seen is None
            else seen.select(RATING_KEY_COLUMNS).toDF("query_id", "item_id")
        )
        matches = find_top_k_matches(
            users or self.users, movies or self.movies, k, excluded
        )
        return matches.toDF("user_id", "rank_no", "movie_id", "score")

    def _vectors(self, kind: str, size: int) -> Vectors:
        factors = self.factors.filter(col("kind") == kind)
        return Vectors(
            factors.select(
                col("entity_id").alias("id"), col("factors").alias("vector")
            ),
            size,
        )


def predict_with_models(models: Sequence[FactorModel], pairs: DataFrame) -> DataFrame:
    """Return the :meth:`FactorModel.predict` output for each of ``models``, with its index in the ``model`` column.

    The models must have the same rank, users and movies. The pairs are joined once for all models.
    """
    rank = models[0].settings.rank
    users = _stack_vectors([model.users for model in models])
    movies = _stack_vectors([model.movies for model in models])
    row_bytes = (
        vector_bytes(len(models) * rank) + len(models) * _NESTED_ARRAY_OVERHEAD_BYTES
    )
    joined = _with_user_and_movie_vectors(
        pairs, users, movies, row_bytes, "inner"
    ).withColumn("model", explode_buckets(len(models)))
    model_vectors = {
        name: col(name)[col("model")] for name in ("user_vector", "movie_vector")
    }
    return joined.withColumns(model_vectors).select(
        *pairs.columns, "model", _prediction_column(rank)
    )


def with_vectors(
    df: DataFrame,
    key: str,
    vectors: Vectors,
    rank: int,
    how: str = "inner",
    costly_rows: bool = False,
) -> DataFrame:
    """Add a ``vector`` column by joining ``vectors`` on ``key`` with :func:`lookup`."""
    vector_df = vectors.rows.select(col("id").alias(key), "vector")
    return lookup(
        df, vector_df, key, vectors.size * vector_bytes(rank), how, costly_rows
    )


def vector_bytes(rank: int) -> int:
    """Estimate the size in bytes of an id and its vector in a broadcast hash table."""
    return NARROW_ROW_BYTES + 4 * rank


class ModelStore:
    """Versioned model storage. Vectors and settings are published together, and earlier versions stay loadable."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path, FACTOR_SCHEMA)

    def save(
        self, model: FactorModel, marker: BatchMark | None = None, **metadata: Any
    ) -> None:
        """Publish ``model`` as the latest version, with its settings and seed."""
        sizes = {"user_count": model.user_count, "movie_count": model.movie_count}
        self.table.replace(
            model.factors,
            marker,
            settings=asdict(model.settings),
            sizes=sizes,
            **metadata,
        )

    def load(self, version_number: int | None = None) -> FactorModel:
        """Load the given model version, defaulting to the latest."""
        version = self.table.version(version_number)
        if not version.number:
            raise FileNotFoundError("no model has been saved here")
        settings = ALSSettings(
            **{
                field.name: version.notes["settings"][field.name]
                for field in fields(ALSSettings)
            }
        )
        return FactorModel(
            self.table.read(version.number), settings, **version.notes["sizes"]
        )


def _with_user_and_movie_vectors(
    pairs: DataFrame, users: Vectors, movies: Vectors, row_bytes: int, how: str
) -> DataFrame:
    """Join both vector tables, larger first, so that if only that join shuffles, the shuffled pairs carry no vector."""
    for kind, vectors in sorted(
        [(USER, users), (MOVIE, movies)], key=lambda side: -side[1].size
    ):
        vector_df = vectors.rows.toDF(f"{kind}_id", f"{kind}_vector")
        pairs = lookup(pairs, vector_df, f"{kind}_id", vectors.size * row_bytes, how)
    return pairs


def _prediction_column(rank: int) -> Column:
    return (
        dot_product("user_vector", "movie_vector", rank)
        .cast("float")
        .alias("prediction")
    )


def _stack_vectors(vector_sets: Sequence[Vectors]) -> Vectors:
    """Join ``vector_sets`` into one row per id, where ``vector`` is an array holding one vector from each set."""
    names = [f"vector_{index}" for index in range(len(vector_sets))]
    vector_dfs = (
        vectors.rows.toDF("id", name)
        for vectors, name in zip(vector_sets, names, strict=True)
    )
    joined = reduce(lambda left, right: left.join(right, "id"), vector_dfs)
    return Vectors(
        joined.select("id", array(*names).alias("vector")), vector_sets[0].size
    )
