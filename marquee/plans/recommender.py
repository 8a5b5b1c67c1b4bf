"""Queries that train, apply and evaluate the ALS factor model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.models import evaluation, list_quality, lists
from marquee.models.factors import FactorModel, ModelStore, ALSSettings
from marquee.models.training import train
from marquee.sources.tables import read_table
from marquee.workspace import create_scratch_dir

# Ratings on or after 2025-07-01 (UTC) are held out for model evaluation.
FIRST_HELD_OUT_SECOND = 1_751_328_000


def als_train_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the model, then return its user and movie factors."""
    store = ModelStore(spark, create_scratch_dir(spark, "model"))
    store.save(_train_model(spark, data_dir))
    return store.load().factors


def als_topk_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top three movies for every user, including movies they have already rated."""
    return _train_model(spark, data_dir).recommend()


def als_requested_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three movies for each requesting user present in the model."""
    model = _train_model(spark, data_dir)
    return model.recommend(
        users=lists.requesting_users(
            model, read_table(spark, data_dir, "reco_requests")
        )
    )


def als_unseen_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top three movies for every user, excluding movies they have already rated."""
    return lists.unseen_recommendations(
        _train_model(spark, data_dir), read_table(spark, data_dir, "ratings")
    )


def als_movie_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten users with the highest predicted rating for each movie."""
    return lists.movie_audiences(_train_model(spark, data_dir))


def als_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's ten nearest neighbours in latent factor space."""
    return lists.factors_with_similar_movies(_train_model(spark, data_dir))


def personal_hot_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-rank the ten most clicked movies for each user by predicted rating."""
    return lists.hot_movies_by_taste(
        _train_model(spark, data_dir), read_table(spark, data_dir, "click_stream")
    )


def approx_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each user's top three by scoring only a candidate set of frequently top-ranked movies."""
    model = _train_model(spark, data_dir)
    return lists.factors_with_top_movies(model, lists.nearly_best_matches(model)).drop(
        "rating_count"
    )


def als_implicit_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three movies for every user from implicit feedback, ignoring rating values."""
    return train(
        read_table(spark, data_dir, "ratings"), ALSSettings(implicit=True)
    ).recommend()


def als_predict_later_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier ratings and predict the held-out ones, dropping cold-start users and movies."""
    split = _split_ratings(spark, data_dir)
    return train(split.training).predict(split.held_out)


def als_fold_in_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold in new users without retraining and return their factors and top three movies."""
    split = _split_ratings(spark, data_dir)
    return lists.factors_with_top_movies(
        lists.fold_in(train(split.training), split.held_out)
    )


def als_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each user's top ten recommendations against their liked movies in the held-out set."""
    split = _split_ratings(spark, data_dir)
    return list_quality.evaluate_ranking(train(split.training), split)


def recommender_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top ten from popularity, item-based, explicit ALS and implicit ALS models on held-out likes."""
    return list_quality.compare_recommenders(_split_ratings(spark, data_dir))


def als_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search rank and regularisation by held-out error and save the selected hyperparameters."""
    store = evaluation.TuningStore(spark, create_scratch_dir(spark, "tuning"))
    store.save(evaluation.grid_search(_split_ratings(spark, data_dir)))
    return store.table.read()


def _train_model(spark: SparkSession, data_dir: str) -> FactorModel:
    return train(read_table(spark, data_dir, "ratings"))


def _split_ratings(spark: SparkSession, data_dir: str) -> evaluation.Split:
    return evaluation.split_by_time(
        read_table(spark, data_dir, "ratings"), FIRST_HELD_OUT_SECOND
    )
