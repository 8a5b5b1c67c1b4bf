"""Ranking evaluation of top-k recommendations against held-out likes."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from marquee.analytics.neighbours import recommend_from_neighbours
from marquee.analytics.ratings import RATING_KEY_COLUMNS, get_liked_pairs
from marquee.models.evaluation import Split
from marquee.models.factors import FactorModel, ALSSettings
from marquee.models.training import TrainingSet, train
from marquee.operators.joins import NARROW_ROW_BYTES, lookup
from marquee.operators.vector_search import Vectors
from marquee.session import run_concurrently
from marquee.workspace import materialize, materialize_with_count


class HeldOutLikes:
    """Ground truth for ranking: held-out likes whose user and movie both occur in training, but not as a pair."""

    def __init__(self, split: Split, model: FactorModel) -> None:
        self._seen = split.training.select(RATING_KEY_COLUMNS)
        likes = get_liked_pairs(model.predict(split.held_out)).join(
            self._seen.distinct(), RATING_KEY_COLUMNS, "left_anti"
        )
        self._likes, self._like_count = materialize_with_count(likes, "later-likes")
        self._users = self._likes.groupBy("user_id").agg(
            count("*").alias("relevant_count")
        )

    def lists_of(self, model: FactorModel, k: int) -> DataFrame:
        """Return the model's top ``k`` unseen movies, only for users with held-out likes."""
        eval_users = self._users.select("user_id")
        max_users = min(self._like_count, model.user_count)
        users = Vectors(
            model.users.rows.join(eval_users.toDF("id"), "id", "left_semi"), max_users
        )
        return model.recommend(
            k,
            users,
            seen=lookup(
                self._seen, eval_users, "user_id", max_users * NARROW_ROW_BYTES
            ),
        )

    def judge(self, recommendations: DataFrame) -> DataFrame:
        """Compute ranking metrics for each user's ``(rank_no, movie_id)`` list. Users without a list get zero hits."""
        user_hits = (
            recommendations.join(
                self._likes.withColumn("is_hit", lit(True)), RATING_KEY_COLUMNS, "left"
            )
            .groupBy("user_id")
            .agg(
                sort_array(collect_list(struct("rank_no", "movie_id")))[
                    "movie_id"
                ].alias("top_movies"),
                count("is_hit").cast("int").alias("hits"),
                F.min(when(col("is_hit"), col("rank_no"))).alias("first_hit"),
            )
        )
        return self._users.join(user_hits, "user_id", "left").select(
            "user_id",
            "relevant_count",
            "top_movies",
            zeroifnull("hits").alias("hit_count"),
            (zeroifnull("hits") / col("relevant_count")).alias("recall"),
            zeroifnull(1 / col("first_hit")).alias("reciprocal_rank"),
        )


def evaluate_ranking(model: FactorModel, split: Split, k: int = 10) -> DataFrame:
    """Return the top ``k`` unseen movies and their ranking metrics for each user with new held-out likes."""
    likes = HeldOutLikes(split, model)
    return likes.judge(likes.lists_of(model, k))


def compare_recommenders(split: Split, k: int = 10) -> DataFrame:
    """Return one row of metrics per recommender, all trained on the same ratings and evaluated on the same users.

    A model that predicts ratings accurately may still recommend irrelevant movies, so prediction error
    does not indicate which recommender to serve.
    """
    training_set = TrainingSet(split.training)
    popularity_model = training_set.by_popularity()
    likes = HeldOutLikes(split, popularity_model)
    recommenders: dict[str, Callable[[], DataFrame]] = {
        "most_rated": lambda: likes.lists_of(popularity_model, k),
        "neighbours": lambda: recommend_from_neighbours(split.training, k),
        "als_on_stars": lambda: likes.lists_of(training_set.fit(), k),
        "als_on_engagement": lambda: likes.lists_of(
            train(split.training, ALSSettings(implicit=True)), k
        ),
    }

    def evaluate(name: str) -> DataFrame:
        metrics = likes.judge(recommenders[name]()).agg(
            lit(name).alias("recommender"),
            count("*").alias("user_count"),
            count("top_movies").alias("served_users"),
            count_if(col("hit_count") > 0).alias("users_with_hit"),
            avg("recall").alias("mean_recall"),
            avg("reciprocal_rank").alias("mean_reciprocal_rank"),
        )
        return materialize(metrics, "list-quality")

    summaries = run_concurrently(
        split.training.sparkSession, [partial(evaluate, name) for name in recommenders]
    )
    return reduce(DataFrame.union, summaries)
