"""Brute-force checks for the matrix factorisation queries.

Each public function is named after a query and takes the query result and its input data directory.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
import pytest

from marquee.operators.factorisation import initialize_vectors
from marquee.plans.recommender import FIRST_HELD_OUT_SECOND
from marquee.plans.sql_fragments import CATALOG, VALID_RATINGS
from tests.support.tables import sql_to_pandas

PAIR = ["user_id", "movie_id"]
_EARLIER = f"coalesce(rated_at < {FIRST_HELD_OUT_SECOND}, true)"
_LATER = f"rated_at >= {FIRST_HELD_OUT_SECOND}"
_SIDES = ("user", "movie")
_SCORE_TOLERANCE = 1e-4


def als_train_factors(result, data_dir):
    ratings = _load_usable_ratings(data_dir)
    for kind, key in zip(_SIDES, PAIR, strict=True):
        counts = result[result.kind == kind].set_index("entity_id").rating_count
        assert counts.to_dict() == ratings[key].value_counts().to_dict()
    assert _compute_rmse_from_factors(result, ratings) < 0.5
    scores = _vectors(result, "user") @ _vectors(result, "movie").T
    expected = _compute_expected_scores(data_dir)
    assert (scores - expected).abs().to_numpy().max() < _SCORE_TOLERANCE


def als_topk_all(result, data_dir):
    ratings = _load_usable_ratings(data_dir)
    _assert_valid_rankings(
        result, "user_id", set(ratings.user_id), "movie_id", set(ratings.movie_id), 3
    )
    _assert_rmse_below_baseline(result, ratings)
    _assert_top_k_per_group(
        result, "user_id", "movie_id", _compute_expected_scores(data_dir)
    )


def als_requested_users(result, data_dir):
    ratings = _load_usable_ratings(data_dir)
    requested_users = set(sql_to_pandas(data_dir, "FROM reco_requests").user_id)
    expected_users = {user for user in ratings.user_id if str(user) in requested_users}
    _assert_valid_rankings(
        result, "user_id", expected_users, "movie_id", set(ratings.movie_id), 3
    )
    _assert_rmse_below_baseline(result, ratings)
    _assert_top_k_per_group(
        result, "user_id", "movie_id", _compute_expected_scores(data_dir)
    )


def als_movie_audience(result, data_dir):
    ratings = _load_usable_ratings(data_dir)
    _assert_valid_rankings(
        result, "movie_id", set(ratings.movie_id), "user_id", set(ratings.user_id), 10
    )
    _assert_rmse_below_baseline(result, ratings)
    _assert_top_k_per_group(
        result, "movie_id", "user_id", _compute_expected_scores(data_dir).T
    )


def als_unseen_top3(result, data_dir):
    ratings = _load_usable_ratings(data_dir)
    seen = _group_movies_by_user(ratings)
    movie_count = ratings.movie_id.nunique()
    expected_lengths = {
        user: min(3, movie_count - len(rated))
        for user, rated in seen.items()
        if len(rated) < movie_count
    }
    assert result.user_id.value_counts().to_dict() == expected_lengths
    users, movies = (
        _build_matrix(
            result.drop_duplicates(f"{kind}_id"), f"{kind}_id", f"{kind}_factors"
        )
        for kind in _SIDES
    )
    for user, rows in result.sort_values("rank_no").groupby("user_id"):
        scores = (movies @ users.loc[user]).drop(seen[user], errors="ignore")
        _assert_top_k(rows.movie_id, scores, 3)
        assert list(rows.score) == pytest.approx(
            list(scores[rows.movie_id]), abs=_SCORE_TOLERANCE
        )
    scorable_ratings = ratings[
        ratings.user_id.isin(users.index) & ratings.movie_id.isin(movies.index)
    ]
    assert _compute_rmse(users, movies, scorable_ratings) < ratings.rating.std(ddof=0)


def als_similar_movies(result, data_dir):
    ratings = _load_usable_ratings(data_dir)
    movies = _vectors(result, "movie")
    unit_vectors = movies.div(np.linalg.norm(movies, axis=1), axis=0).fillna(0)
    for row in result[result.kind == "movie"].itertuples():
        similarities = (unit_vectors @ unit_vectors.loc[row.entity_id]).drop(
            row.entity_id
        )
        _assert_top_k(row.similar_movies, similarities, 10, tolerance=1e-5)
    assert result[result.kind == "user"].similar_movies.isna().all()
    assert _compute_rmse_from_factors(result, ratings) < ratings.rating.std(ddof=0)


def personal_hot_list(result, data_dir):
    ratings = _load_usable_ratings(data_dir)
    most_clicked_sql = f"""
        WITH {VALID_RATINGS} SELECT movie_id, count(*) AS clicks FROM click_stream SEMI JOIN usable USING (movie_id)
        GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"""
    top_click_counts = (
        sql_to_pandas(data_dir, most_clicked_sql).set_index("movie_id").clicks
    )
    _assert_valid_rankings(
        result,
        "user_id",
        set(ratings.user_id),
        "movie_id",
        set(top_click_counts.index),
        10,
    )
    assert list(result.click_count) == list(top_click_counts[result.movie_id])
    ordered = result.sort_values(
        ["user_id", "score", "movie_id"], ascending=[True, False, True]
    )
    assert (ordered.rank_no == ordered.groupby("user_id").cumcount() + 1).all()
    _assert_rmse_below_baseline(result, ratings)
    _assert_top_k_per_group(
        result,
        "user_id",
        "movie_id",
        _compute_expected_scores(data_dir)[top_click_counts.index],
    )


def approx_recommendations(result, data_dir):
    ratings = _load_usable_ratings(data_dir)
    users = _vectors(result, "user")
    movies = _vectors(result, "movie")
    in_exact_top_k = []
    for row in result[result.kind == "user"].itertuples():
        scores = movies @ users.loc[row.entity_id]
        recommended_scores = scores[row.top_movies]
        assert len(set(row.top_movies)) == 3
        assert (np.diff(recommended_scores) <= _SCORE_TOLERANCE).all()
        in_exact_top_k.extend(
            recommended_scores >= scores.nlargest(3).iloc[-1] - _SCORE_TOLERANCE
        )
    assert np.mean(in_exact_top_k) >= 0.9
    assert result[result.kind == "movie"].top_movies.isna().all()
    assert _compute_rmse_from_factors(result, ratings) < ratings.rating.std(ddof=0)


def als_implicit_top3(result, data_dir):
    interactions_sql = "SELECT DISTINCT user_id, movie_id FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL"
    interactions = sql_to_pandas(data_dir, interactions_sql)
    _assert_valid_rankings(
        result,
        "user_id",
        set(interactions.user_id),
        "movie_id",
        set(interactions.movie_id),
        3,
    )
    assert (
        len(result.merge(interactions))
        > interactions.movie_id.value_counts().nlargest(3).sum()
    )


def als_predict_later_ratings(result, data_dir):
    expected = _load_warm_start_ratings(data_dir)
    assert sorted(result[expected.columns].itertuples(index=False)) == sorted(
        expected.itertuples(index=False)
    )
    assert (result.groupby(PAIR).prediction.nunique() == 1).all()
    assert result.prediction.corr(result.rating) > (0.25 if len(result) > 5_000 else 0)


def als_fold_in_users(result, data_dir):
    train = _load_usable_ratings(data_dir, _EARLIER)
    holdout = _load_usable_ratings(data_dir, _LATER)
    movies = _vectors(result, "movie")
    user_rows = result[result.kind == "user"].set_index("entity_id")
    movie_rows = result[result.kind == "movie"].set_index("entity_id")
    assert movie_rows.rating_count.to_dict() == train.movie_id.value_counts().to_dict()
    assert movie_rows.top_movies.isna().all()
    new_user_ratings = holdout[
        ~holdout.user_id.isin(train.user_id) & holdout.movie_id.isin(movies.index)
    ]
    assert sorted(user_rows.index) == sorted(set(new_user_ratings.user_id)) != []
    for user, ratings in new_user_ratings.groupby("user_id"):
        x = movies.loc[ratings.movie_id].to_numpy()
        expected_factors = np.linalg.solve(
            x.T @ x + 0.01 * len(ratings) * np.eye(10), x.T @ ratings.rating.to_numpy()
        )
        assert user_rows.rating_count[user] == len(ratings)
        assert user_rows.factors[user] == pytest.approx(
            expected_factors, abs=_SCORE_TOLERANCE
        )
        _assert_top_k(user_rows.top_movies[user], movies @ expected_factors, 3)


def als_ranking_quality(result, data_dir):
    train = _load_usable_ratings(data_dir, _EARLIER)
    holdout = _load_warm_start_ratings(data_dir)
    seen = _group_movies_by_user(train)
    movies = set(train.movie_id)
    relevant = {
        user: unseen
        for user, liked in _group_movies_by_user(holdout[holdout.rating >= 4]).items()
        if (unseen := liked - seen[user])
    }
    assert sorted(result.user_id) == sorted(relevant) != []
    for row in result.itertuples():
        candidates, relevant_ids = movies - seen[row.user_id], relevant[row.user_id]
        assert (
            len(row.top_movies)
            == len(candidates.intersection(row.top_movies))
            == min(10, len(candidates))
        )
        hit_ranks = [
            rank
            for rank, movie in enumerate(row.top_movies, start=1)
            if movie in relevant_ids
        ]
        assert (row.relevant_count, row.hit_count, row.recall) == (
            len(relevant_ids),
            len(hit_ranks),
            len(hit_ranks) / len(relevant_ids),
        )
        assert row.reciprocal_rank == (1 / hit_ranks[0] if hit_ranks else 0)


def recommender_comparison(result, data_dir):
    train = _load_usable_ratings(data_dir, _EARLIER)
    holdout = _load_warm_start_ratings(data_dir)
    seen = _group_movies_by_user(train)
    metrics = result.set_index("recommender")
    relevant = {
        user: unseen
        for user, liked in _group_movies_by_user(holdout[holdout.rating >= 4]).items()
        if (unseen := liked - seen[user])
    }
    most_rated = (
        train.movie_id.value_counts()
        .sort_index()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    recalls, reciprocal_ranks = [], []
    for user, relevant_ids in relevant.items():
        hit_ranks = (
            np.flatnonzero(
                most_rated[~most_rated.isin(seen[user])][:10].isin(relevant_ids)
            )
            + 1
        )
        recalls.append(len(hit_ranks) / len(relevant_ids))
        reciprocal_ranks.append((1 / hit_ranks).max(initial=0))
    expected = [
        len(relevant),
        len(relevant),
        np.count_nonzero(recalls),
        np.mean(recalls),
        np.mean(reciprocal_ranks),
    ]
    assert list(metrics.loc["most_rated"]) == pytest.approx(expected)
    assert sorted(metrics.index) == [
        "als_on_engagement",
        "als_on_stars",
        "most_rated",
        "neighbours",
    ]
    assert (metrics.user_count == len(relevant)).all()
    assert (metrics.drop("neighbours").served_users == len(relevant)).all()
    assert (
        metrics.mean_recall * metrics.user_count <= metrics.users_with_hit + 1e-9
    ).all()


def als_tuning(result, data_dir):
    holdout = _load_warm_start_ratings(data_dir)
    train_mean = _load_usable_ratings(data_dir, _EARLIER).rating.mean()
    trials = result.set_index(["factor_count", "reg_text"])
    assert sorted(trials.index) == [
        (rank, reg_param) for rank in (5, 10) for reg_param in ("0.01", "0.1", "1")
    ]
    assert (trials.test_count == len(holdout)).all()
    assert list(trials.mean_rmse) == pytest.approx(
        [_root_mean_square(holdout.rating - train_mean)] * 6
    )
    assert list(trials.index[trials.is_best]) == [trials.test_rmse.idxmin()]
    for rank in (5, 10):
        assert trials.train_rmse[rank, "0.01"] < min(
            trials.test_rmse[rank, "0.01"], trials.train_rmse[rank, "1"]
        )


def recommend_job(result, data_dir):
    ratings = _load_usable_ratings(data_dir)
    recos = _cast_store_rows(result, data_dir)
    _assert_valid_rankings(
        recos,
        "user_id",
        set(sorted(set(ratings.user_id))[:5]),
        "movie_id",
        set(ratings.movie_id),
        3,
    )
    top_scores = recos[recos.rank_no == 1].set_index("user_id").score
    assert (
        top_scores >= ratings.groupby("user_id").rating.mean()[top_scores.index]
    ).all()
    _assert_top_k_per_group(
        recos, "user_id", "movie_id", _compute_expected_scores(data_dir)
    )


def recommend_all_users_job(result, data_dir):
    ratings = _load_usable_ratings(data_dir)
    refreshed = _cast_store_rows(result[result.refreshed], data_dir)
    assert refreshed.user_id.value_counts().to_dict() == dict.fromkeys(
        ratings.user_id, 3
    )
    _assert_rmse_below_baseline(refreshed, ratings)
    _assert_top_k_per_group(
        refreshed, "user_id", "movie_id", _compute_expected_scores(data_dir)
    )
    stored = sql_to_pandas(
        data_dir, "SELECT * EXCLUDE (written_at), false AS refreshed FROM stored_recos"
    )
    unchanged = stored[~stored.row_key.isin(refreshed.row_key)]
    assert sorted(result[~result.refreshed].itertuples(index=False)) == sorted(
        unchanged.itertuples(index=False)
    )


def _load_usable_ratings(data_dir, condition="true") -> pd.DataFrame:
    return sql_to_pandas(
        data_dir,
        f"WITH {VALID_RATINGS} SELECT user_id, movie_id, rating FROM usable WHERE {condition}",
    )


def _load_warm_start_ratings(data_dir) -> pd.DataFrame:
    train = _load_usable_ratings(data_dir, _EARLIER)
    holdout = _load_usable_ratings(data_dir, _LATER)
    return holdout[
        holdout.user_id.isin(train.user_id) & holdout.movie_id.isin(train.movie_id)
    ]


def _group_movies_by_user(ratings) -> dict[int, set[int]]:
    return ratings.groupby("user_id").movie_id.agg(set).to_dict()


def _build_matrix(rows, key, column) -> pd.DataFrame:
    matrix = pd.DataFrame(np.stack(rows[column]).astype(float), index=rows[key])
    assert (
        matrix.index.is_unique
        and matrix.shape[1] == 10
        and np.isfinite(matrix.to_numpy()).all()
    )
    return matrix


def _vectors(result, kind) -> pd.DataFrame:
    return _build_matrix(result[result.kind == kind], "entity_id", "factors")


def _root_mean_square(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def _compute_rmse(users, movies, ratings) -> float:
    predictions = (
        users.loc[ratings.user_id].to_numpy() * movies.loc[ratings.movie_id].to_numpy()
    ).sum(axis=1)
    return _root_mean_square(predictions - ratings.rating)


def _compute_rmse_from_factors(result, ratings) -> float:
    users, movies = (_vectors(result, kind) for kind in _SIDES)
    assert (set(users.index), set(movies.index)) == (
        set(ratings.user_id),
        set(ratings.movie_id),
    )
    return _compute_rmse(users, movies, ratings)


def _assert_top_k(listed, scores, k, tolerance=_SCORE_TOLERANCE):
    assert len(set(listed)) == len(listed)
    assert list(scores[listed]) == pytest.approx(
        list(scores.nlargest(k)), abs=tolerance
    )


@cache
def _compute_expected_scores(data_dir) -> pd.DataFrame:
    """Return the user-by-movie score matrix from a reference ALS fit with default settings, solving one vector at a time."""
    ratings = _load_usable_ratings(data_dir)
    (user_idx, user_ids), (movie_idx, movie_ids) = (
        pd.factorize(ratings[key].to_numpy(), sort=True) for key in PAIR
    )

    def solve_factors(entity_idx, fixed_factors):
        groups = pd.Series(entity_idx).groupby(entity_idx).indices.values()
        systems = (
            (fixed_factors[rows], ratings.rating.to_numpy()[rows]) for rows in groups
        )
        return np.array(
            [
                np.linalg.solve(x.T @ x + 0.01 * len(x) * np.eye(10), x.T @ y)
                for x, y in systems
            ]
        )

    user_vectors = initialize_vectors(user_ids, rank=10, seed=42)
    for _ in range(10):
        movie_vectors = solve_factors(movie_idx, user_vectors[user_idx])
        user_vectors = solve_factors(user_idx, movie_vectors[movie_idx])
    return pd.DataFrame(user_vectors @ movie_vectors.T, user_ids, movie_ids)


def _assert_top_k_per_group(result, group_col, item_col, scores):
    """Assert that each group contains the top items from its row of ``scores`` and reports matching scores."""
    for group_id, rows in result.sort_values("score", ascending=False).groupby(
        group_col
    ):
        _assert_top_k(rows[item_col], scores.loc[group_id], len(rows))
        assert list(rows.score) == pytest.approx(
            list(scores.loc[group_id][rows[item_col]]), abs=_SCORE_TOLERANCE
        )


def _assert_valid_rankings(
    result, group_col, expected_groups, item_col, valid_items, k
):
    """Assert that each group has ``k`` distinct valid items with finite scores, ranked from 1 by descending score."""
    ordered = result.sort_values([group_col, "rank_no"])
    assert list(ordered[group_col]) == list(np.repeat(sorted(expected_groups), k))
    assert list(ordered.rank_no) == list(range(1, k + 1)) * len(expected_groups)
    assert (
        set(result[item_col]) <= valid_items
        and not result.duplicated([group_col, item_col]).any()
    )
    assert (
        np.isfinite(result.score).all()
        and (np.diff(ordered.score.to_numpy().reshape(-1, k)) <= 0).all()
    )


def _assert_rmse_below_baseline(result, ratings):
    joined = result.merge(ratings, on=PAIR)
    assert _root_mean_square(joined.score - joined.rating) < ratings.rating.std(ddof=0)


def _cast_store_rows(rows, data_dir) -> pd.DataFrame:
    titles = sql_to_pandas(
        data_dir, f"WITH {CATALOG} SELECT movie_id::VARCHAR AS id, title FROM catalog"
    ).set_index("id")
    assert (
        rows.row_key.is_unique
        and (rows.row_key == rows.user_id + "_" + rows.movie_id).all()
    )
    assert (rows.movie_title == rows.movie_id.map(titles.title).fillna("unknown")).all()
    return rows.astype(dict.fromkeys(PAIR, "int64")).assign(
        score=rows.predict_rating.astype(float)
    )
