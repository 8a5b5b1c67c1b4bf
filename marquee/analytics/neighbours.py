"""Neighbourhood-based collaborative filtering and association rules, with no trained model."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    sqrt,
    stack,
    when,
)

from marquee.analytics.ratings import get_liked_pairs, get_rated_pairs
from marquee.functions.numeric import round_for_ties
from marquee.operators.cooccurrence import (
    build_frequent_baskets,
    frequent_pairs,
    frequent_triples,
)
from marquee.operators.joins import NARROW_ROW_BYTES, fits_broadcast, lookup
from marquee.operators.ranking import top_k_per_group
from marquee.operators.set_similarity import similar_sets
from marquee.operators.sizing import task_count
from marquee.workspace import materialize, materialize_with_count

VOTES_PER_TASK = 2_000_000
_MIN_VOTES_PER_TASK = 100_000


def similar_movies(ratings: DataFrame, k: int = 10, min_common: int = 3) -> DataFrame:
    """Return each movie's ``k`` nearest neighbours by cosine similarity of their rater sets.

    A pair of movies must share at least ``min_common`` raters.
    """
    return _find_nearest_movies(
        materialize(get_rated_pairs(ratings), "rated-pairs"), k, min_common
    )


def recommend_from_neighbours(
    ratings: DataFrame, k: int = 3, n_neighbours: int = 10, min_common: int = 3
) -> DataFrame:
    """Return each user's top ``k`` unrated movies, scored by total similarity to the movies they rated."""
    pairs, pair_count = materialize_with_count(get_rated_pairs(ratings), "rated-pairs")
    nearest, edge_count = materialize_with_count(
        _find_nearest_movies(pairs, n_neighbours, min_common), "neighbours"
    )
    # Self-edges with null similarity flag already rated movies, which avoids an anti join to exclude them.
    sources = nearest.filter(col("rank_no") == 1).select("movie_id")
    edges = nearest.select("movie_id", "similar_id", "similarity").union(
        sources.select("*", "movie_id", lit(None))
    )
    edge_bytes = 2 * edge_count * NARROW_ROW_BYTES
    if fits_broadcast(ratings.sparkSession, edge_bytes):
        # Each user has at most one row per edge, so one task can aggregate a user's rows without another shuffle.
        n_partitions = task_count(
            ratings.sparkSession,
            pair_count * n_neighbours,
            _MIN_VOTES_PER_TASK,
            VOTES_PER_TASK,
        )
        pairs = lookup(pairs, sources, "movie_id", edge_bytes, "left_semi").repartition(
            n_partitions, "user_id"
        )
    candidates = (
        lookup(pairs, edges, "movie_id", edge_bytes)
        .groupBy("user_id", col("similar_id").alias("movie_id"))
        .agg(
            F.sum("similarity").alias("score"),
            count("*").alias("source_count"),
            bool_or(col("similarity").isNull()).alias("is_rated"),
        )
        .filter(~col("is_rated"))
    )
    ranked = top_k_per_group(
        candidates, ["user_id"], [round_for_ties("score").desc(), "movie_id"], k
    )
    return ranked.select("user_id", "rank_no", "movie_id", "score", "source_count")


def find_similar_users(
    ratings: DataFrame, min_movies: int = 20, min_overlap: float = 0.7
) -> DataFrame:
    """Find user pairs with similar sets of rated movies. Metrics are exact, but a pair may occasionally be missed."""
    memberships = materialize(
        get_rated_pairs(ratings).toDF("set_id", "item_id"), "rated-pairs"
    )
    return similar_sets(memberships, min_movies, min_overlap).toDF(
        "user_id", "other_id", "common_movies", "overlap"
    )


def mine_association_rules(
    ratings: DataFrame,
    min_users: int = 5,
    min_support: Fraction = Fraction(1, 200),
    min_confidence: float = 0.25,
) -> DataFrame:
    """Mine association rules over liked movies, with one or two antecedents and one consequent.

    A rule must be supported by at least ``min_users`` users and a ``min_support`` fraction of users with any likes.
    Itemsets are capped at three movies; FP-growth has no such limit and would enumerate every subset of a
    large shared basket.
    """
    likes = materialize(get_liked_pairs(ratings).toDF("basket_id", "item_id"), "likes")
    total_users = likes.select("basket_id").distinct().count()
    baskets = build_frequent_baskets(
        likes, max(min_users, math.ceil(total_users * min_support))
    )
    pairs = materialize(frequent_pairs(baskets), "liked-together")
    pair_rules = pairs.select(
        _explode_rules(("first", None, "second"), ("second", None, "first")), "together"
    )
    triple_rules = frequent_triples(baskets, pairs).select(
        _explode_rules(
            ("first", "second", "third"),
            ("first", "third", "second"),
            ("second", "third", "first"),
        ),
        "together",
    )
    triple_rules = triple_rules.join(
        pairs.toDF("lead", "other_lead", "pair_count"), ["lead", "other_lead"]
    )
    rules = baskets.described(
        pair_rules.unionByName(triple_rules, allowMissingColumns=True),
        "lead",
        "other_lead",
        "then",
    )
    confidence = col("together") / coalesce("pair_count", "lead_count")
    return rules.filter(confidence >= min_confidence).select(
        least("lead_id", "other_lead_id").alias("first_id"),
        when(col("other_lead").isNotNull(), greatest("lead_id", "other_lead_id")).alias(
            "second_id"
        ),
        "then_id",
        col("together").alias("user_count"),
        confidence.alias("confidence"),
        (confidence * total_users / col("then_count")).alias("lift"),
    )


def _find_nearest_movies(pairs: DataFrame, k: int, min_common: int) -> DataFrame:
    baskets = build_frequent_baskets(pairs.toDF("basket_id", "item_id"), min_common)
    symmetric_pairs = stack(lit(2), "first", "second", "second", "first").alias(
        "movie", "similar"
    )
    pair_counts = frequent_pairs(baskets, nearest=k).select(
        symmetric_pairs, col("together").alias("common_raters")
    )
    similarity = col("common_raters") / sqrt(
        col("movie_count").cast("double") * col("similar_count")
    )
    scored = baskets.described(pair_counts, "movie", "similar").withColumn(
        "similarity", similarity
    )
    ranked = top_k_per_group(
        scored, ["movie_id"], [round_for_ties("similarity").desc(), "similar_id"], k
    )
    return ranked.select(
        "movie_id", "rank_no", "similar_id", "common_raters", "similarity"
    )


def _explode_rules(*rule_specs: tuple[str, str | None, str]) -> Column:
    """Return a generator expression that emits one ``(lead, other_lead, then)`` row per rule spec.

    Each spec names the columns for the antecedent, the optional second antecedent and the consequent.
    """
    columns = (
        col(name) if name else lit(None).cast("bigint")
        for spec in rule_specs
        for name in spec
    )
    return stack(lit(len(rule_specs)), *columns).alias("lead", "other_lead", "then")
