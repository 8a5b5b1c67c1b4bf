"""Tests for the DataFrame helpers that limit how much data is sampled, collected and broadcast."""

from marquee.llm.frames import adaptive_join, sample_by_hash, top_k_by_count
from marquee.operators.joins import MAX_BROADCAST_BYTES_KEY
from marquee.session import session_settings
from tests.support.tables import get_executed_plan, rows


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        rows(sample_by_hash(spark.range(0, 5_000, 1, num_partitions), 40))
        for num_partitions in (1, 7)
    )
    assert first == second and len(first) == 40


def test_top_k_by_count_handles_ties(spark):
    counts_df = spark.range(5_000).selectExpr("id", "greatest(100 - id, 1) AS count")
    actual = [
        count for _, count in top_k_by_count(counts_df, "id", "count", 300).collect()
    ]
    assert actual == [*range(100, 0, -1), *[1] * 200]


def test_array_elements_count_towards_broadcast_limit(spark):
    with session_settings(spark, {MAX_BROADCAST_BYTES_KEY: "2000"}):
        for length, is_broadcast in ((1, True), (500, False)):
            lookup_df = spark.range(3).selectExpr(
                "id", f"sequence(1, {length}) AS numbers"
            )
            assert (
                "BroadcastHashJoin"
                in get_executed_plan(adaptive_join(spark.range(9), lookup_df, "id"))
            ) == is_broadcast
