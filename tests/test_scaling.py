"""Scalability tests: scan pruning, partial aggregation, broadcast limits and skew handling."""

import re
from functools import partial

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from marquee.analytics.catalog import with_movie_details
from marquee.operators import cooccurrence, factorisation
from marquee.operators.bipartite import bipartite_graph
from marquee.operators.joins import MAX_BROADCAST_BYTES_KEY, lookup, salted_join
from marquee.operators.key_ranges import covering_ranges
from marquee.operators.keyed_table import KeyedTable
from marquee.plans.listing import all_queries
from marquee.session import run_concurrently, session_settings
from marquee.streaming.totals import DistinctClickTotalsJob
from tests.support.results import assert_query_result
from tests.support.tables import get_executed_plan, create_df, rows, count_scanned_rows

QUERIES = all_queries()

# Queries whose plan changes when a table exceeds the broadcast, block or shard size limit.
SIZE_DEPENDENT_QUERIES = [
    "als_fold_in_users",
    "als_movie_audience",
    "als_similar_movies",
    "als_unseen_top3",
    "also_liked_rules",
    "approx_similar_users",
    "click_lateness_by_delay",
    "daily_category_top10",
    "movie_walk_rank",
    "neighbour_recommendations",
    "rating_bias_baseline",
    "rating_graph_components",
    "reco_lookup",
    "stored_reco_coverage",
    "stream_position_lookup",
    "stream_reco_serving",
    "user_category_taste",
]

NO_BROADCAST_CONF = {
    MAX_BROADCAST_BYTES_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# AQE partition size thresholds, scaled down for the test data.
SMALL_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}


def _get_query_plan(spark, folders, name):
    return get_executed_plan(QUERIES[name].run(spark, folders["small"]))


def _create_skewed_clicks_with_titles(spark):
    """Return clicks joined to movie titles, with a third of the clicks on movie 7."""
    clicks = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 7, id % 1000) movie_id", "xxhash64(id)"
    )
    movies = spark.range(1_000).selectExpr(
        "id AS movie_id", "concat('Part ', id) AS title", "'Drama' AS category"
    )
    return with_movie_details(clicks, movies, "title")


def test_filters_are_pushed_down_to_scan(spark, folders):
    assert "EqualTo(category,Sci-Fi)" in _get_query_plan(
        spark, folders, "category_members"
    )


def test_trending_movies_pushes_down_event_time_filter(spark, folders, monkeypatch):
    monkeypatch.setattr(
        "marquee.analytics.popularity.number_rows", lambda counts, _: counts
    )
    assert re.search(
        r"PushedFilters: \[[^]]*GreaterThan\(event_time,",
        _get_query_plan(spark, folders, "trending_movies"),
    )


def test_small_batch_lookup_prunes_buckets_without_shuffling_table(spark):
    table = KeyedTable(
        spark.range(20_000).selectExpr("id", "id * 2 AS value"),
        "id",
        size_bytes=40 << 20,
    )
    batch = create_df(spark, "id bigint", [(7,), (7,), (-1,), (None,)])
    assert rows(table.joined_to(batch, "left")) == [
        (None, None),
        (-1, None),
        (7, 14),
        (7, 14),
    ]
    matched_df = table.rows_for(batch)
    assert "SortMergeJoin" not in get_executed_plan(matched_df)
    assert count_scanned_rows(matched_df) < 20_000 / 10


def test_old_duplicate_click_does_not_scan_intermediate_history(spark, tmp_path):
    job = DistinctClickTotalsJob(spark, str(tmp_path))
    for batch_id in range(5):
        job.seen.add(
            spark.range(batch_id * 1_000, (batch_id + 1) * 1_000, 1, 1).selectExpr(
                "id AS click_id", "7 movie_id"
            )
        )
    seen_df = job.seen_near(
        create_df(
            spark, "click_id bigint, movie_id bigint", [(3, 7), (4_999, 7), (5_000, 7)]
        )
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(seen_df)
    assert count_scanned_rows(seen_df) == 2_000
    assert rows(seen_df) == [(3, 7), (4_999, 7)]


def test_covering_ranges_include_all_sparse_keys(spark):
    keys = (
        spark.range(5_000)
        .selectExpr("xxhash64(id) AS id")
        .union(create_df(spark, "id bigint", [(-(2**63),), (None,)]))
    )
    in_ranges, key_count = covering_ranges(keys, "id")
    assert keys.filter(in_ranges).count() == key_count == 5_001


def test_large_basket_segment_pairs_are_spread_across_partitions(spark):
    segments = spark.range(200).selectExpr(
        "7 AS basket_id", "id AS segment", "array(id) AS items"
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = [
            size
            for _, size in rows(
                cooccurrence._pair_basket_segments(segments)
                .groupBy(spark_partition_id())
                .count()
            )
        ]
    assert sum(partition_sizes) == 200 * 201 / 2
    assert max(partition_sizes) < sum(partition_sizes) / 2


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("category_counts", "category:string"),
        ("ratings_clean", "user_id:bigint,movie_id:bigint,rating:double"),
        ("sliding_counts", "movie_id:bigint,event_time:timestamp"),
    ],
)
def test_unused_columns_are_pruned(spark, folders, name, columns):
    assert set(
        re.findall(r"ReadSchema: struct<(.*?)>", _get_query_plan(spark, folders, name))
    ) == {columns}


def test_partial_count_and_top_n_limit_run_before_shuffles(spark, folders):
    stages = (
        _get_query_plan(spark, folders, "window_top10")
        .partition("== Initial Plan ==")[2]
        .split("Exchange hashpartitioning")
    )
    assert len(stages) == 3
    assert re.search(r"WindowGroupLimit .*, 10, Partial", stages[1])
    assert "partial_count" in stages[2]


def test_joining_node_values_does_not_shuffle_edges(spark):
    edges = spark.range(120_000).selectExpr(
        "id % 5000 AS user_id", "id % 37 AS movie_id"
    )
    values = spark.range(5_000).selectExpr("id AS user_id", "id / 7 AS value")
    with bipartite_graph(edges, "user_id", "movie_id") as graph:
        edge_partitions = graph.edges.select(
            "user_id", "movie_id", spark_partition_id()
        )
        joined_df = graph.with_large_values(values).select(
            "user_id", "movie_id", spark_partition_id()
        )
        assert joined_df.exceptAll(edge_partitions).isEmpty()


def test_training_iteration_shuffles_messages_but_not_ratings(spark, monkeypatch):
    monkeypatch.setattr(factorisation, "EDGES_PER_BLOCK", 100)
    edges = factorisation.BlockedEdges(
        spark.range(300).selectExpr("id % 50", "id % 7", "double(id % 5)")
    )
    plans, materialize = [], factorisation.materialize

    def materialize_spy(df, label):
        plans.append(get_executed_plan(df))
        return materialize(df, label)

    monkeypatch.setattr(factorisation, "materialize", materialize_spy)
    edges.factorise(
        factorisation.Objective(rank=2, ridge=0.01, implicit=False, seed=1),
        iterations=1,
    )
    assert all(
        "InMemoryTableScan" in plan and "ENSURE_REQUIREMENTS" not in plan
        for plan in plans
    )


def test_ratings_are_partitioned_into_blocks_without_sort(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        factorisation,
        "materialize",
        lambda blocks, _: plans.append(get_executed_plan(blocks)),
    )
    factorisation.BlockedEdges(
        spark.range(300).selectExpr("id % 50", "id % 7", "double(id % 5)")
    )
    assert len(plans) == 1 and "Sort" not in plans[0]


def test_training_uses_at_most_one_python_worker_per_task(spark, monkeypatch):
    edges = factorisation.BlockedEdges(
        spark.range(300).selectExpr("id % 50", "id % 7", "double(id % 5)")
    )
    worker_counts = []
    materialize = factorisation.materialize

    def count_workers(node, parent_count=0):
        worker_count = (
            0
            if node.nodeName().startswith("Repartition")
            else parent_count + node.nodeName().endswith("InArrow")
        )
        worker_counts.append(worker_count)
        for index in range(node.children().size()):
            count_workers(node.children().apply(index), worker_count)

    def materialize_spy(df, label):
        count_workers(df._jdf.queryExecution().analyzed())
        return materialize(df, label)

    monkeypatch.setattr(factorisation, "materialize", materialize_spy)
    vectors = edges.factorise(
        factorisation.Objective(rank=2, ridge=0.01, implicit=False, seed=1),
        iterations=1,
    )
    assert rows(vectors.groupBy("is_left").count()) == [(False, 7), (True, 50)]
    assert max(worker_counts) == 1


def test_small_catalog_is_broadcast(spark):
    assert "BroadcastHashJoin" in get_executed_plan(
        _create_skewed_clicks_with_titles(spark)
    )


def test_hot_movie_key_triggers_skew_join(spark):
    with session_settings(spark, {**NO_BROADCAST_CONF, **SMALL_PARTITIONS_CONF}):
        plan = get_executed_plan(_create_skewed_clicks_with_titles(spark))
    assert "skew=true" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    join_key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id") % 50)
    fact_df = spark.range(0, 36_000, numPartitions=8).select(
        join_key.alias("key"), (col("id") % 2).alias("fact")
    )
    lookup_df = create_df(
        spark, "key bigint, value int", [(7, 1), (7, 2), (8, 3), (None, 4), (99, 5)]
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        salted_df = salted_join(fact_df, lookup_df, "key", how)
        unsalted_df = fact_df.join(lookup_df, "key", how)
        assert salted_df.columns == unsalted_df.columns
        assert rows(salted_df.groupBy(salted_df.columns).count()) == rows(
            unsalted_df.groupBy(unsalted_df.columns).count()
        )


@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_spreads_duplicate_rows_across_partitions(spark, hot_key):
    join_key = when(col("id") % 3 == 0, hot_key).otherwise(col("id"))
    skewed_df = spark.range(0, 300_000, numPartitions=32).select(join_key.alias("id"))
    with session_settings(
        spark, {**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = lookup(
            skewed_df,
            spark.range(1_000).withColumn("value", col("id") + 1),
            "id",
            1,
            "left",
        )
        partition_sizes = [
            size for _, size in rows(joined_df.groupBy(spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 300_000
    assert max(partition_sizes) < 300_000 / 4


@pytest.fixture(scope="module")
def without_broadcasts(spark, folders):
    def run_query(name):
        return QUERIES[name].run(spark, folders["awkward"]).toArrow()

    with session_settings(
        spark, NO_BROADCAST_CONF
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr("marquee.operators.joins.LEAST_ROWS_PER_SALT", 10)
        patch.setattr("marquee.operators.factorisation.EDGES_PER_BLOCK", 200)
        patch.setattr("marquee.operators.factorisation.MOST_EDGES_PER_NODE", 12)
        patch.setattr("marquee.operators.vector_search.ITEMS_PER_SHARD", 6)
        results = run_concurrently(
            spark, [partial(run_query, name) for name in SIZE_DEPENDENT_QUERIES]
        )
    return dict(zip(SIZE_DEPENDENT_QUERIES, results, strict=True))


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_results_are_correct_above_broadcast_limit(folders, without_broadcasts, name):
    assert_query_result(name, without_broadcasts[name], folders["awkward"])
