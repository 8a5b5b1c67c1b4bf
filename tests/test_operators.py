"""Test operators against brute-force results, with shard and tile sizes reduced so small inputs span many of them."""

import tracemalloc
from collections import Counter
from itertools import accumulate, combinations, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from marquee.operators import components, cooccurrence, set_similarity, vector_search
from marquee.operators.least_squares import solve_per_key, solve_ridge
from marquee.operators.ranking import number_rows, running_sum, top_k, top_k_per_group
from marquee.operators.vector_search import Vectors, find_top_k_matches
from marquee.session import session_settings
from tests.support.tables import create_df, rows


@pytest.fixture(autouse=True)
def several_tasks(spark):
    """Disable AQE partition coalescing, which would reduce every shuffle of these small inputs to one task."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_row_numbers_and_running_sums_span_range_partitions(spark):
    rng = Random(1)
    scores = [(key, rng.choice([5, 5, rng.randrange(2**40)])) for key in range(500)]
    numbered = number_rows(
        create_df(spark, "key bigint, score bigint", scores), [desc("score"), "key"]
    )
    summed = running_sum(numbered, "rank_no", "score", "so_far", rows_per_range=37)
    keys, values = zip(*sorted(scores, key=lambda row: (-row[1], row[0])), strict=True)
    assert rows(summed.select("rank_no", "key", "so_far")) == list(
        zip(range(1, 501), keys, accumulate(values))
    )


def test_top_k_breaks_ties_by_secondary_sort_keys(spark):
    scores = create_df(
        spark,
        "team string, key int, score int",
        [("a", 3, 9), ("a", 1, 9), ("a", 2, 1), (None, 4, 5)],
    )
    order = [desc("score"), "key"]
    assert rows(top_k(scores, order, 3).select("rank_no", "key")) == [
        (1, 1),
        (2, 3),
        (3, 4),
    ]
    assert rows(top_k_per_group(scores, ["team"], order, 2).drop("score")) == [
        (None, 4, 1),
        ("a", 1, 1),
        ("a", 3, 2),
    ]


@pytest.mark.parametrize("items_per_shard", [7, 1_000])
@pytest.mark.parametrize("by_direction", [False, True])
def test_vector_search_matches_brute_force(
    spark, monkeypatch, items_per_shard, by_direction
):
    monkeypatch.setattr(vector_search, "ITEMS_PER_SHARD", items_per_shard)
    monkeypatch.setattr(vector_search, "QUERIES_PER_BLOCK", 16)
    rng = np.random.default_rng(1)
    # Small integers give exact scores and many ties. Query 0 and item 0 are zero vectors.
    queries = rng.integers(-3, 4, (30, 3)) * (np.arange(30) > 0)[:, None]
    items = rng.integers(-2, 3, (40, 3)) * (np.arange(40) % 5)[:, None]
    excluded = {(1, item) for item in range(40)} | {(2, item) for item in range(38)}
    excluded |= {
        (int(query), int(item)) for query, item in rng.integers(3, 45, (300, 2))
    }

    def to_vectors(matrix):
        return Vectors(
            create_df(
                spark, "id bigint, vector array<float>", enumerate(matrix.tolist())
            ),
            len(matrix),
        )

    excluded_df = create_df(spark, "query_id long, item_id long", excluded)
    actual = find_top_k_matches(
        to_vectors(queries), to_vectors(items), 4, excluded_df, by_direction
    )
    expected = []
    for query, scores in enumerate(queries @ items.T):
        candidates = sorted(
            (-score, item)
            for item, score in enumerate(scores)
            if (query, item) not in excluded
        )
        expected += [
            (query, rank, item, -score)
            for rank, (score, item) in enumerate(candidates[:4], start=1)
        ]
    assert rows(actual) == expected


@pytest.mark.parametrize("rank", [1, 2, 10])
def test_batched_ridge_solver_matches_numpy(rank):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(50, 4, rank))
    moments = rng.normal(size=(50, rank))
    matrices = vectors.mT @ vectors
    # This matrix requires row pivoting once the ridge term is added.
    matrices[0] = np.eye(rank)[::-1] - 0.5 * np.eye(rank)
    expected = np.linalg.solve(matrices + 0.5 * np.eye(rank), moments[:, :, None])[
        :, :, 0
    ]
    actual = solve_ridge(matrices[:, *np.triu_indices(rank)], moments, np.full(50, 0.5))
    assert actual == pytest.approx(expected, rel=1e-10)


def test_vector_search_memory_does_not_scale_with_exclusions():
    items = pa.table(
        {
            "item_id": np.arange(1_000),
            "item_vector": [[1_000.0 - item] for item in range(1_000)],
        }
    )

    def measure_peak_bytes(min_exclusions):
        counts = min_exclusions + np.arange(2_000) % 7
        columns = {
            "id": np.arange(2_000),
            "vector": [[1.0]] * 2_000,
            "excluded": list(map(np.arange, counts)),
        }
        queries = pa.Table.from_batches(pa.table(columns).to_batches(300))
        tracemalloc.start()
        try:
            assert (
                vector_search._top_k_in_tile(queries, items, 1)["item_id"].to_pylist()
                == counts.tolist()
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    small_peak = measure_peak_bytes(100)
    large_peak = measure_peak_bytes(900)
    assert large_peak - small_peak < 2 * 800 * 2_000


@pytest.mark.parametrize("items_per_shard", [100, 200])
def test_long_exclusion_lists_reduce_block_size(spark, monkeypatch, items_per_shard):
    monkeypatch.setattr(vector_search, "ITEMS_PER_SHARD", items_per_shard)
    monkeypatch.setattr(vector_search, "EXCLUDED_PER_BLOCK", 5_000)
    calls = []
    apply_per_tile = vector_search.apply_per_tile
    monkeypatch.setattr(
        vector_search,
        "apply_per_tile",
        lambda *args: calls.append(args) or apply_per_tile(*args),
    )
    queries = Vectors(spark.range(400).selectExpr("id", "array(1F) AS vector"), 400)
    items = Vectors(
        spark.range(200).selectExpr("id", "array(float(200 - id)) AS vector"), 200
    )
    excluded = spark.range(400 * 180).selectExpr(
        "id div 180 AS query_id", "id % 180 AS item_id"
    )
    assert rows(find_top_k_matches(queries, items, 1, excluded)) == [
        (query, 1, 180, 20.0) for query in range(400)
    ]
    for probes, *_ in calls:
        assert (
            max(
                pair_count
                for _, pair_count in rows(
                    probes.groupBy("tile").agg(F.sum(F.size("excluded")))
                )
            )
            < 2 * 5_000
        )


@pytest.mark.parametrize("same_segment", [False, True])
def test_pair_counting_memory_does_not_scale_with_batch_size(same_segment):
    def measure_peak_bytes(basket_count):
        membership = np.random.default_rng(0).random((basket_count, 64)) < 0.5
        items = pa.ListArray.from_arrays(
            np.append(0, membership.sum(axis=1).cumsum()),
            64 + np.nonzero(membership)[1],
        )
        batches = [pa.record_batch({"first": items, "second": items})]
        expected = membership.T.astype(float) @ membership - same_segment * np.diag(
            membership.sum(axis=0)
        )
        tracemalloc.start()
        try:
            assert np.array_equal(
                cooccurrence._count_pairs(batches, 64, same_segment)[0], expected
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    small_peak = measure_peak_bytes(5_000)
    large_peak = measure_peak_bytes(20_000)
    assert large_peak - small_peak < 2 * 32 * 15_000


def test_unit_vector_search_probes_only_nearby_shards(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "ITEMS_PER_SHARD", 64)
    calls = []
    apply_per_tile = vector_search.apply_per_tile
    monkeypatch.setattr(
        vector_search,
        "apply_per_tile",
        lambda *args: calls.append(args) or apply_per_tile(*args),
    )
    points = np.random.default_rng(2).normal(size=(2_048, 4))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    items = create_df(
        spark, "id bigint, vector array<double>", enumerate(points.tolist())
    )
    query_ids = np.flatnonzero(points[:, 0] > 0.7)
    actual = find_top_k_matches(
        Vectors(items.where("vector[0] > 0.7"), len(query_ids)),
        Vectors(items, 2_048),
        5,
        None,
        True,
    )
    expected = np.argsort(-points[query_ids] @ points.T)[:, :5]
    assert [item for _, _, item, _ in rows(actual)] == expected.ravel().tolist()
    assert sum(probes.count() for probes, *_ in calls) < len(query_ids) * 32 / 4
    assert all(
        shuffled_items.count() < 2_048 * 3 / 4 for _, shuffled_items, *_ in calls
    )


@pytest.fixture
def baskets(monkeypatch):
    """Return baskets with skewed item frequencies. The first basket contains every item."""
    monkeypatch.setattr(cooccurrence, "ITEMS_PER_SEGMENT", 8)
    monkeypatch.setattr(cooccurrence, "SEGMENTS_PER_SHARE", 2)
    monkeypatch.setattr(cooccurrence, "ENTRIES_PER_TILE", 200)
    monkeypatch.setattr(cooccurrence, "TRIPLES_PER_TILE", 400)
    rng = Random(2)
    items = [2**33 * i - 1 for i in range(30)]
    weights = [1 / (1 + rank) for rank in range(30)]
    return [
        set(items),
        *(set(rng.choices(items, weights, k=rng.randint(1, 12))) for _ in range(120)),
    ]


def _index_baskets(spark, baskets):
    entries = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return cooccurrence.build_frequent_baskets(
        create_df(spark, "basket_id bigint, item_id bigint", entries), min_count=3
    )


def _count_frequent_itemsets(baskets, size):
    counts = Counter(
        itemset for basket in baskets for itemset in combinations(sorted(basket), size)
    )
    return sorted((itemset, count) for itemset, count in counts.items() if count >= 3)


def _decode_itemsets(indexed, itemsets):
    item_cols = itemsets.columns[:-1]
    decoded = indexed.described(itemsets, *item_cols).select(
        *(f"{item_col}_id" for item_col in item_cols), "together"
    )
    return sorted((tuple(sorted(row[:-1])), row[-1]) for row in rows(decoded))


def test_pairs_and_triples_are_counted_exactly(spark, baskets):
    indexed = _index_baskets(spark, baskets)
    pairs = spark.createDataFrame(cooccurrence.frequent_pairs(indexed).toArrow())
    assert _decode_itemsets(indexed, pairs) == _count_frequent_itemsets(baskets, 2)
    assert _decode_itemsets(
        indexed, cooccurrence.frequent_triples(indexed, pairs)
    ) == _count_frequent_itemsets(baskets, 3)


def test_pair_pruning_preserves_nearest_neighbours(spark, baskets):
    indexed = _index_baskets(spark, baskets)
    all_pairs = dict(_count_frequent_itemsets(baskets, 2))
    retained_pairs = dict(
        _decode_itemsets(indexed, cooccurrence.frequent_pairs(indexed, nearest=2))
    )
    assert retained_pairs.items() < all_pairs.items()
    totals = Counter(item for basket in baskets for item in basket)
    for item in {item for pair in all_pairs for item in pair}:
        similarities = {
            (a, b): n / (totals[a] * totals[b]) ** 0.5
            for (a, b), n in all_pairs.items()
            if item in (a, b)
        }
        threshold = sorted(similarities.values())[-2:][0]
        assert {
            pair for pair, cosine in similarities.items() if cosine >= threshold
        } <= retained_pairs.keys()


@pytest.mark.parametrize("sets_per_crowd", [1, 5, 1_000])
def test_similar_sets_handles_duplicates_and_skewed_buckets(
    spark, monkeypatch, sets_per_crowd
):
    monkeypatch.setattr(set_similarity, "SETS_PER_CROWD", sets_per_crowd)
    monkeypatch.setattr(set_similarity, "SETS_PER_TILE_SIDE", 4)
    monkeypatch.setattr(set_similarity, "ITEMS_PER_SALT", 10)
    rng = Random(3)
    sets = [set(range(30))] * 20 + [set(rng.sample(range(33), 29)) for _ in range(12)]
    sets += [set(rng.sample(range(500), 25)) for _ in range(30)] + [set(range(19))] * 2
    # These sets share too few items to match each other, but each has Jaccard similarity of exactly 0.7 with the shared subset.
    sets += [
        {*range(600, 621), *rng.sample(range(700, 9_000), 9)} for _ in range(25)
    ] + [set(range(600, 621))]
    entries = [
        (set_id, item) for set_id, members in enumerate(sets) for item in members
    ]
    actual = set_similarity.similar_sets(
        create_df(spark, "set_id bigint, item_id bigint", entries),
        20,
        0.7,
        miss_rate=1e-9,
    )
    assert rows(actual) == [
        (left, right, len(a & b), len(a & b) / len(a | b))
        for (left, a), (right, b) in combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= 20 and len(a & b) / len(a | b) >= 0.7
    ]


def test_connected_components_handles_long_chains_and_hubs(spark, monkeypatch):
    monkeypatch.setattr(components, "BATCHES_PER_STEP", 2)
    chain = Random(4).sample(range(1_000, 2_000), 600)
    spokes = range(-300, 0)
    edges = [
        *pairwise(chain),
        *((2**63 - 1, spoke) for spoke in spokes),
        (5, 5),
        (6, 7),
        (7, 6),
        (6, 7),
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}
    ):
        labels = components.connected_components(
            create_df(spark, "source bigint, target bigint", edges)
        ).toPandas()
    groups = sorted(sorted(group) for _, group in labels.groupby("label").node)
    assert groups == [[*spokes, 2**63 - 1], [5], [6, 7], sorted(chain)]


def test_per_key_ridge_solutions_match_numpy(spark):
    rng = np.random.default_rng(5)
    keys = rng.choice([1, 1, 2, 3], 200)
    targets = rng.normal(size=200)
    keys[0], vectors = 9, rng.normal(size=(200, 4))
    records = zip(
        keys.tolist(), [1.0] * 200, targets.tolist(), vectors.tolist(), strict=True
    )
    observations = create_df(
        spark, "id bigint, weight double, target double, vector array<double>", records
    )
    solutions = rows(
        solve_per_key(
            observations.withColumn("row_count", lit(1)), rank=4, ridge_per_row=0.1
        )
    )
    assert [(key, count) for key, count, _ in solutions] == sorted(
        Counter(keys.tolist()).items()
    )
    for key, count, vector in solutions:
        features = vectors[keys == key]
        expected = np.linalg.solve(
            features.T @ features + 0.1 * count * np.eye(4),
            features.T @ targets[keys == key],
        )
        assert vector == pytest.approx(expected, abs=1e-6)
