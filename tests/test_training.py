"""Tests for fitting, saving and applying the ALS factor model."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from marquee.models import training
from marquee.models.factors import ALSSettings
from marquee.models.forecast import backtest_latest_day
from marquee.operators import factorisation
from marquee.operators.joins import lookup
from tests.support.tables import timestamp_at, create_df, rows

RATINGS = "user_id bigint, movie_id bigint, rating double"

# Include negative and 64-bit IDs, several of which collide in their low 32 bits.
USER_IDS = [*range(30), -1, -2, 2**31, 2**32, 2**32 + 1, 2**63 - 1]
MOVIES = [*range(20), -1, 2**32, 2**33 + 1]
SMALL_SETTINGS = ALSSettings(rank=2, iterations=5)


def test_half_step_allocates_no_per_rating_working_memory(spark, monkeypatch):
    monkeypatch.setattr(
        factorisation, "_LEAST_EDGES_PER_BLOCK", factorisation.EDGES_PER_BLOCK
    )
    objective = factorisation.Objective(rank=10, ridge=0.01, implicit=False, seed=1)

    def measure_peak_bytes(num_users):
        ratings = spark.range(100 * num_users).selectExpr(
            "id div 100", "id % 1000", "double(id % 5)"
        )
        packed = factorisation.BlockedEdges(ratings)._packed.toArrow()
        messages = create_df(spark, factorisation._MESSAGE_SCHEMA, []).toArrow()
        tracemalloc.start()
        try:
            for edges in (packed, packed.slice(0, 0), packed):
                messages = factorisation._run_half_step(
                    objective, 1, True, False, (pa.scalar(0),), edges, messages
                )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(10_000) - measure_peak_bytes(5_000) < 8 * 500_000


def _pack_single_block(users, movies, counts, totals):
    zeros = np.zeros(len(users), np.int32)
    columns = {
        "own": users,
        "other": movies,
        "other_block": zeros,
        "rows": counts,
        "total": totals,
    }
    return pa.Table.from_batches(
        factorisation._pack_edges(
            pa.table({"block": zeros, "side": zeros, **columns}).to_batches()
        )
    )


def _get_final_messages(objective, *edge_tables):
    messages = pa.table({"sender": pa.array([], pa.int32())})
    for edges in edge_tables:
        messages = factorisation._run_half_step(
            objective, 1, True, False, (pa.scalar(0),), edges, messages
        )
    return messages


def _create_record_batches(users, movies, counts, totals, batch_size):
    zeros = np.zeros(len(users), np.int32)
    columns = {
        "own": users,
        "other": movies,
        "other_block": movies % 3,
        "rows": counts,
        "total": totals,
    }
    return pa.table({"block": zeros, "side": zeros, **columns}).to_batches(batch_size)


def test_packing_does_not_buffer_64_bit_ids_or_sort_keys_for_all_ratings():
    pairs = np.random.default_rng(0).permutation(1_000_000)
    batches = _create_record_batches(
        pairs // 50 << 33,
        pairs % 5_003 << 33,
        np.ones_like(pairs),
        pairs % 10 / 2,
        10_000,
    )
    tracemalloc.start()
    try:
        packed = pa.Table.from_batches(factorisation._pack_edges(batches))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 28 * len(pairs)
    assert packed.nbytes < 11 * len(pairs)


@pytest.mark.parametrize("movie_count", [255, 256, 257, 65_535, 65_536, 65_537])
def test_packing_is_lossless_at_dtype_boundaries(monkeypatch, movie_count):
    monkeypatch.setattr(factorisation, "_EDGES_PER_RUN", movie_count // 3)
    pairs = np.random.default_rng(0).permutation(2 * movie_count)
    # One user rates every movie and so spans several runs. Only the last run needs wide dtypes for counts and totals.
    users = np.where(pairs < movie_count, -(2**63), pairs // 7)
    movies = pairs % movie_count << 33
    counts = np.append(pairs[1:] % 3 + 1, 2**40)
    totals = np.append(pairs[1:] % 10 / 2, 0.1)
    packed = pa.Table.from_batches(
        factorisation._pack_edges(
            _create_record_batches(users, movies, counts, totals, movie_count // 10)
        )
    )
    user_edges, movie_edges = (
        factorisation._unpack_adjacency(packed, is_own) for is_own in (True, False)
    )
    assert user_edges.ids.tolist() == sorted(set(users))
    assert list(zip(movie_edges.homes, movie_edges.ids)) == sorted(
        set(zip(movies % 3, movies))
    )
    for edges, reverse_edges, endpoints in (
        (user_edges, movie_edges, (users, movies)),
        (movie_edges, user_edges, (movies, users)),
    ):
        actual_columns = (
            np.repeat(edges.ids, np.diff(edges.starts)),
            reverse_edges.ids[edges.partners],
            edges.counts,
            edges.totals,
        )
        assert sorted(zip(*(column.tolist() for column in actual_columns))) == sorted(
            zip(*endpoints, counts, totals)
        )


def test_half_step_stores_no_partial_sums_for_long_tail_movies():
    movies = np.arange(100_000)
    objective = factorisation.Objective(rank=10, ridge=0.01, implicit=False, seed=1)
    packed = _pack_single_block(
        movies // 50, movies, np.ones(len(movies)), movies % 5.0
    )
    tracemalloc.start()
    try:
        messages = _get_final_messages(objective, packed, packed.slice(0, 0), packed)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert messages.nbytes < 110 * len(movies)
    assert peak_bytes < 500 * len(movies)


@pytest.mark.parametrize("rank", [1, 4, 20])
@pytest.mark.parametrize("implicit", [False, True])
def test_rare_and_popular_movie_factors_use_all_ratings(monkeypatch, rank, implicit):
    monkeypatch.setattr(factorisation, "_NODES_PER_STRIP", 7)
    rng = np.random.default_rng(0)
    users, movies = np.nonzero(np.arange(30)[:, None] <= rng.permutation(30))
    counts = rng.integers(1, 4, len(users))
    totals = rng.random(len(users))
    packed = _pack_single_block(users, movies, counts, totals)
    messages = _get_final_messages(
        factorisation.Objective(rank, 0.1, implicit, 0), packed, packed.slice(0, 0)
    )
    user_factors = factorisation.initialize_vectors(np.arange(30), rank, 0)
    weights, targets = (totals, totals + counts) if implicit else (counts, totals)
    for movie, vector in enumerate(
        np.frombuffer(messages["vectors"][0].as_py()).reshape(30, rank)
    ):
        mask = movies == movie
        rater_factors = user_factors[users[mask]]
        normal_matrix = (
            rater_factors.T * weights[mask] @ rater_factors
            + implicit * user_factors.T @ user_factors
        )
        normal_matrix += 0.1 * counts[mask].sum() * np.eye(rank)
        assert vector == pytest.approx(
            np.linalg.solve(normal_matrix, targets[mask] @ rater_factors), abs=1e-10
        )


@pytest.mark.parametrize("implicit", [False, True])
def test_batched_solve_covers_every_edge_at_full_precision(monkeypatch, implicit):
    monkeypatch.setattr(factorisation, "_EDGES_PER_STRIP", 7)
    monkeypatch.setattr(factorisation, "_NODES_PER_STRIP", 4)
    rng = np.random.default_rng(0)
    users, movies = np.nonzero(rng.random((30, 20)) < np.linspace(0.1, 1, 30)[:, None])
    counts = rng.choice([1, 2, 4_097], len(users))
    totals = rng.random(len(users))
    zeros = users * 0
    columns = {
        "own": users << 33,
        "other": movies,
        "other_block": zeros,
        "rows": counts,
        "total": totals,
    }
    edges = pa.table({"block": zeros.astype(np.int32), "side": zeros, **columns})
    user_edges = factorisation._unpack_adjacency(
        pa.Table.from_batches(factorisation._pack_edges(edges.to_batches(2))),
        is_own=True,
    )
    movie_factors = rng.random((20, 3))
    row_counts, vectors = factorisation._solve_block(
        factorisation.Objective(3, 0.1, implicit, 0),
        user_edges.ids,
        user_edges,
        movie_factors,
        [],
    )
    assert user_edges.ids.tolist() == np.unique(users << 33).tolist()
    weights, targets = (totals, totals + counts) if implicit else (counts, totals)
    for user, row_count, vector in zip(np.unique(users), row_counts, vectors):
        mask = users == user
        rated_factors = movie_factors[movies[mask]]
        normal_matrix = rated_factors.T * weights[mask] @ rated_factors + 0.1 * counts[
            mask
        ].sum() * np.eye(3)
        assert row_count == counts[mask].sum()
        assert vector == pytest.approx(
            np.linalg.solve(normal_matrix, targets[mask] @ rated_factors), rel=1e-10
        )


def test_nodes_with_similar_degree_are_batched_together():
    offsets = np.arange(501).cumsum()
    batches = list(factorisation._batch_nodes_by_degree(offsets))
    assert sorted(
        index for _, edge_indices, is_edge in batches for index in edge_indices[is_edge]
    ) == list(range(offsets[-1]))
    assert sum(edge_indices.size for _, edge_indices, _ in batches) < 1.25 * offsets[-1]
    assert len(batches) < 50


def _assert_user_factors_optimal(ratings, model):
    """Assert that re-solving user factors from individual ratings reproduces them, since training solves users last."""
    solved_factors = training.solve_factors(
        ratings, "user_id", model.movies, model.settings
    )
    recomputed, fitted = (
        np.array([row[-1] for row in rows(vectors)])
        for vectors in (solved_factors, model.users.rows)
    )
    assert recomputed == pytest.approx(fitted, abs=1e-4)


def test_forecast_learns_growth_without_target_leakage(spark):
    def run_backtest(last_day_counts):
        counts = {
            (movie, day): movie * 2**day for movie in (1, 2) for day in range(4)
        } | last_day_counts
        clicks = [
            (movie, timestamp_at(days=day))
            for (movie, day), count in counts.items()
            for _ in range(count)
        ]
        backtest = backtest_latest_day(
            create_df(spark, "movie_id bigint, event_time timestamp", clicks)
        )
        return [forecast for *_, forecast in rows(backtest)]

    assert run_backtest({(1, 4): 1}) == pytest.approx([16, 32])
    assert run_backtest({(2, 4): 500, (3, 4): 9}) == pytest.approx([16, 32])
