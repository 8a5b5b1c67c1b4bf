"""Brute-force checks for approximate queries, clustering and multi-step jobs.

Each public function is named after a query and takes the query result and its input data directory.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from marquee.plans.dashboard import TOTALS_BACKFILL_SQL
from marquee.plans.ratings import RATINGS_MERGE_SQL, USER_CATEGORY_TASTE_SQL
from marquee.plans.sql_fragments import (
    CATALOG,
    TIMED_CLICKS,
    VALID_RATINGS,
    sliding_windows_sql,
)
from tests.support.tables import sql_to_pandas

_DAILY_CLICKS = f"WITH {TIMED_CLICKS} SELECT event_time::DATE AS click_day, movie_id, count(*) AS n FROM timed GROUP BY ALL"


def approx_audience_sizes(result, data_dir):
    exact_sql = f"""
        WITH {VALID_RATINGS}, {CATALOG}, dated AS (
            SELECT user_id, coalesce(category, 'unknown') AS category,
                   strftime(make_timestamp(rated_at * 1000000), '%Y-%m') AS month
            FROM usable LEFT JOIN catalog USING (movie_id) WHERE rated_at BETWEEN 1 AND 4102444799)
        SELECT category, coalesce(month, 'all') AS period_name, count(*) AS rating_count, count(DISTINCT user_id) AS n
        FROM dated GROUP BY GROUPING SETS ((category, month), (category))"""
    joined = result.merge(
        sql_to_pandas(data_dir, exact_sql), how="outer", validate="1:1"
    )
    assert (
        (joined.user_estimate - joined.n).abs() <= np.maximum(2, 0.05 * joined.n)
    ).all()


def approx_hot_movies_stream(result, data_dir):
    exact_counts = sql_to_pandas(data_dir, _DAILY_CLICKS)
    exact_counts["day_clicks"] = exact_counts.groupby("click_day").n.transform("sum")
    joined = exact_counts.merge(result, how="left", validate="1:1")
    click_share = joined.n / joined.day_clicks
    is_reported = joined.click_estimate.notna()
    assert is_reported.sum() == len(result)
    assert (
        is_reported[click_share >= 0.01].all()
        and not is_reported[click_share < 0.008].any()
    )
    assert ((joined.click_estimate - joined.n).abs() <= 0.001 * joined.day_clicks)[
        is_reported
    ].all()


def approx_window_count_quantiles(result, data_dir):
    exact_sql = f"""
        WITH {sliding_windows_sql("click_stream")}
        SELECT window_start::DATE AS click_day, count(*) AS n FROM windows GROUP BY window_start ORDER BY n"""
    counts_by_day = dict(
        iter(sql_to_pandas(data_dir, exact_sql).groupby("click_day").n)
    )
    assert sorted(result.click_day) == sorted(counts_by_day)
    for row in result.itertuples():
        click_counts = counts_by_day[row.click_day].to_numpy()
        assert (row.window_count, row.max_load) == (len(click_counts), click_counts[-1])
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = np.flatnonzero(click_counts == estimate) + 1
            assert (
                np.abs(ranks - quantile * len(click_counts)).min()
                <= 0.002 * len(click_counts) + 1
            )


def approx_similar_users(result, data_dir):
    exact_sql = f"""
        WITH {VALID_RATINGS}, sized AS (
            SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM (SELECT DISTINCT user_id, movie_id FROM usable)
            QUALIFY n >= 20)
        SELECT a.user_id, b.user_id AS other_id, count(*) AS common_movies,
               count(*) / (a.n + b.n - count(*)) AS overlap
        FROM sized a JOIN sized b ON a.movie_id = b.movie_id AND a.user_id < b.user_id
        GROUP BY a.user_id, b.user_id, a.n, b.n HAVING overlap >= 0.7"""
    actual, expected = (
        set(pairs.itertuples(index=False))
        for pairs in (result, sql_to_pandas(data_dir, exact_sql))
    )
    assert len(actual) == len(result) and actual <= expected != set()
    assert len(expected - actual) <= math.ceil(0.05 * len(expected))
    assert all(pair.overlap < 1 for pair in expected - actual)


def click_forecast(result, data_dir):
    daily = (
        sql_to_pandas(data_dir, _DAILY_CLICKS)
        .pivot(index="movie_id", columns="click_day", values="n")
        .fillna(0)
    )
    with_history = daily[daily.iloc[:, :-1].any(axis=1)]
    forecasts = result.sort_values("movie_id")
    assert list(forecasts.movie_id) == list(with_history.index) and set(
        forecasts.click_day
    ) == {daily.columns[-1]}
    assert np.array_equal(
        forecasts[["previous_clicks", "actual_clicks"]], with_history.iloc[:, -2:]
    )
    errors = forecasts.forecast - forecasts.actual_clicks
    assert (forecasts.forecast >= 0).all()
    assert (
        errors.abs().mean()
        <= 1.25 * (forecasts.previous_clicks - forecasts.actual_clicks).abs().mean()
    )
    assert np.square(errors).sum() < np.square(forecasts.actual_clicks).sum()


def user_taste_clusters(result, data_dir):
    tastes = sql_to_pandas(data_dir, USER_CATEGORY_TASTE_SQL)
    assignments = result.set_index("user_id").sort_index()
    features = tastes.pivot(
        index="user_id", columns="category", values="movie_share"
    ).fillna(0)
    assert (
        assignments.movie_count.to_dict()
        == tastes.groupby("user_id").movie_count.sum().to_dict()
    )
    assert set(assignments.cluster_no) <= set(range(8))
    centroids = features.groupby(assignments.cluster_no).mean()
    assigned_sq_dist = np.square(
        features.to_numpy() - centroids.loc[assignments.cluster_no].to_numpy()
    ).sum(axis=1)
    nearest_sq_dist = (
        np.square(features.to_numpy()[:, None] - centroids.to_numpy())
        .sum(axis=2)
        .min(axis=1)
    )
    assert assignments.squared_distance.to_numpy() == pytest.approx(
        assigned_sq_dist, abs=1e-9
    )
    assert np.mean(assigned_sq_dist <= nearest_sq_dist + 1e-12) >= 0.9
    assert (
        assigned_sq_dist.sum()
        <= 0.7 * np.square(features - features.mean()).to_numpy().sum()
    )


def rating_graph_components(result, data_dir):
    neighbours = defaultdict(set)
    for user, movie in (
        sql_to_pandas(
            data_dir, f"WITH {VALID_RATINGS} SELECT user_id, movie_id FROM usable"
        )
        .to_numpy()
        .tolist()
    ):
        neighbours["user", user].add(("movie", movie))
        neighbours["movie", movie].add(("user", user))
    expected = []
    while neighbours:
        component, frontier = set(), {next(iter(neighbours))}
        while frontier:
            component |= frontier
            frontier = (
                set().union(*(neighbours.pop(node) for node in frontier)) - component
            )
        label, sizes = min(
            node_id for kind, node_id in component if kind == "user"
        ), Counter(kind for kind, _ in component)
        expected += [
            (*node, label, sizes["user"], sizes["movie"]) for node in component
        ]
    assert sorted(result.itertuples(index=False)) == sorted(expected)


def nightly_refresh_job(result, data_dir):
    user_ids = set(sql_to_pandas(data_dir, RATINGS_MERGE_SQL).user_id.astype(str))
    totals = (
        sql_to_pandas(data_dir, TOTALS_BACKFILL_SQL)
        .astype({"movie_id": str})
        .set_index("movie_id")
        .total_click
    )
    assert result.row_key.is_unique and set(result.row_key) >= set(
        sql_to_pandas(data_dir, "FROM stored_recos").row_key
    )
    assert (result.user_id.value_counts()[list(user_ids)] >= 3).all()
    assert (result.total_click == result.movie_id.map(totals).fillna(0)).all()


def stream_model_refresh(result, data_dir):
    batches = result.sort_values("batch_id")
    assert batches.line_count.sum() == len(sql_to_pandas(data_dir, "FROM rating_lines"))
    assert batches.rating_count.iloc[-1] == len(
        sql_to_pandas(data_dir, RATINGS_MERGE_SQL)
    )
    assert list(batches.incumbent_rmse.isna()) == [True] + [False] * (len(batches) - 1)
    assert (
        batches.published
        == (batches.candidate_rmse < batches.incumbent_rmse.fillna(math.inf))
    ).all()
    assert (batches.model_version == batches.published.cumsum()).all()
