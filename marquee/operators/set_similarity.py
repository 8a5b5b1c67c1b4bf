"""Jaccard set similarity join: MinHash LSH generates candidate pairs, which are then verified exactly.

Identical sets are deduplicated before the search, so they are never missed and duplicates add no
search cost. Oversized buckets whose sets only share a few frequent items are split by prefix
filtering on each set's rarest items, which loses no pairs (Bayardo, Ma and Srikant, WWW 2007).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    greatest,
    least,
    lit,
    row_number,
    xxhash64,
    zeroifnull,
)

from marquee.operators.joins import NARROW_ROW_BYTES, lookup
from marquee.operators.tiling import explode_buckets, hash_bucket
from marquee.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

SETS_PER_CROWD = 256
SETS_PER_TILE_SIDE = 512
ITEMS_PER_SALT = 100_000


def similar_sets(
    memberships: DataFrame, min_size: int, min_jaccard: float, miss_rate: float = 0.005
) -> DataFrame:
    """Find pairs of similar sets from distinct ``(set_id, item_id)`` rows.

    Returns ``(left_id, right_id, common, overlap)`` with ``left_id < right_id`` and no false positives. A pair
    exactly at ``min_jaccard`` is missed with probability ``miss_rate``, and more similar pairs far less often.
    """
    members, distinct_sets, set_count = _deduplicate_sets(memberships, min_size)
    set_items = lookup(
        memberships, distinct_sets, "set_id", set_count * NARROW_ROW_BYTES
    )
    buckets, max_bucket_size = _drop_singleton_buckets(
        _assign_lsh_buckets(
            set_items, *choose_lsh_params(set_count, min_jaccard, miss_rate)
        )
    )
    if max_bucket_size > SETS_PER_CROWD:
        buckets = _split_oversized_buckets(buckets, set_items, min_jaccard)
    candidates = _generate_candidate_pairs(buckets, min_jaccard)
    self_pairs = distinct_sets.filter(col("copies") > 1).select(
        "set_id", "set_id", "copies", "copies", "size", lit(1.0)
    )
    pairs = materialize(
        _verify_candidate_pairs(candidates, memberships, min_jaccard).union(self_pairs),
        "similar-sets",
    )
    return _expand_duplicate_sets(pairs, members)


def choose_lsh_params(
    set_count: int, min_jaccard: float, miss_rate: float
) -> tuple[int, int]:
    """Return the number of LSH bands and the number of hashes per band.

    Hashes per band increase with the number of sets, so random collisions per set do not grow with the data.
    """
    hashes_per_band = max(4, math.ceil(math.log10(max(set_count, 1))))
    if min_jaccard >= 1:
        return 1, hashes_per_band
    return (
        math.ceil(math.log(miss_rate) / math.log1p(-(min_jaccard**hashes_per_band))),
        hashes_per_band,
    )


def _deduplicate_sets(
    memberships: DataFrame, min_size: int
) -> tuple[DataFrame, DataFrame, int]:
    """Deduplicate sets by size and a 128-bit digest, using the smallest id as the canonical id."""
    digests = [
        bit_xor(xxhash64(lit(seed), "item_id")).alias(f"digest_{seed}")
        for seed in range(2)
    ]
    sets = memberships.groupBy(col("set_id").alias("member_id")).agg(
        count("*").alias("size"), *digests
    )
    sets = materialize(sets.filter(col("size") >= min_size), "sets")
    dedup_keys = ["size", "digest_0", "digest_1"]
    distinct_sets = sets.groupBy(dedup_keys).agg(
        F.min("member_id").alias("set_id"), count("*").alias("copies")
    )
    distinct_sets, set_count = materialize_with_count(distinct_sets, "distinct-sets")
    members = sets.join(distinct_sets, dedup_keys).select("set_id", "member_id")
    return members, distinct_sets.select("set_id", "size", "copies"), set_count


def _assign_lsh_buckets(
    set_items: DataFrame, num_bands: int, hashes_per_band: int
) -> DataFrame:
    # A MinHash signature is much wider than an input row, so colocate each set's rows before computing it.
    colocated = set_items.repartition(
        "set_id", hash_bucket(ceil(col("size") / ITEMS_PER_SALT), "item_id")
    )
    minhashes = (
        F.min(xxhash64("seed", lit(index))) for index in range(hashes_per_band)
    )
    return (
        colocated.withColumn("band", explode_buckets(num_bands))
        .withColumn("seed", xxhash64("band", "item_id"))
        .groupBy("set_id", "size", "copies", "band")
        .agg(xxhash64(*minhashes).alias("bucket"))
        .drop("band")
    )


def _drop_singleton_buckets(buckets: DataFrame) -> tuple[DataFrame, int]:
    """Drop single-row buckets. Return the remaining rows with their bucket's ``count``, and the maximum count."""
    buckets = materialize(buckets, "buckets")
    counts = buckets.groupBy("bucket").count().filter(col("count") > 1)
    counts, metrics = materialize_with_metrics(
        counts, "bucket-sizes", rows=count("*"), most=zeroifnull(F.max("count"))
    )
    return (
        lookup(buckets, counts, "bucket", metrics["rows"] * NARROW_ROW_BYTES),
        metrics["most"],
    )


def _split_oversized_buckets(
    buckets: DataFrame, set_items: DataFrame, min_jaccard: float
) -> DataFrame:
    """Split each oversized bucket into one sub-bucket per prefix item, if that yields fewer candidate pairs."""
    oversized = buckets.filter(col("count") > SETS_PER_CROWD).withColumnsRenamed(
        {"bucket": "crowd", "count": "sets"}
    )
    prefixes = _select_prefix_items(
        set_items.join(oversized.select("set_id").distinct(), "set_id"), min_jaccard
    )
    sub_buckets, _ = _drop_singleton_buckets(
        oversized.join(prefixes, "set_id").withColumn(
            "bucket", xxhash64("crowd", "item_id")
        )
    )
    comparisons = sub_buckets.groupBy("crowd", "sets").agg(
        F.sum(col("count") / col("sets")).alias("per_set")
    )
    # Sets in these buckets also share their prefix items, so splitting would only generate duplicate pairs.
    unsplittable = comparisons.filter(col("per_set") >= col("sets")).select("crowd")
    unsplittable, num_unsplittable = materialize_with_count(
        unsplittable, "alike-crowds"
    )
    unsplit = lookup(
        buckets,
        unsplittable.toDF("bucket"),
        "bucket",
        num_unsplittable * NARROW_ROW_BYTES,
    )
    split = lookup(
        sub_buckets,
        unsplittable,
        "crowd",
        num_unsplittable * NARROW_ROW_BYTES,
        "left_anti",
    ).select(buckets.columns)
    return (
        buckets.filter(col("count") <= SETS_PER_CROWD)
        .unionByName(unsplit)
        .unionByName(split)
    )


def _select_prefix_items(set_items: DataFrame, min_jaccard: float) -> DataFrame:
    """Select each set's rarest items for prefix filtering.

    A prefix has one more item than a matching set can be missing, so matching sets always share a prefix item.
    """
    set_items = materialize(set_items, "crowded-sets")
    frequencies, item_count = materialize_with_count(
        set_items.groupBy("item_id").count(), "item-frequencies"
    )
    rank = row_number().over(Window.partitionBy("set_id").orderBy("count", "item_id"))
    ranked = lookup(
        set_items, frequencies, "item_id", item_count * NARROW_ROW_BYTES
    ).withColumn("place", rank)
    return ranked.filter(
        (col("size") - col("place") + 1) / col("size") >= min_jaccard
    ).select("set_id", "item_id")


def _generate_candidate_pairs(buckets: DataFrame, min_jaccard: float) -> DataFrame:
    """Return pairs of sets that share a bucket and have a size ratio of at least ``min_jaccard``."""
    join_input = buckets.select("bucket", "count", "count", "set_id", "size", "copies")
    left, right = (
        join_input.toDF(
            "bucket",
            "left_rows",
            "right_rows",
            f"{side}_id",
            f"{side}_size",
            f"{side}_copies",
        )
        for side in ("left", "right")
    )
    return (
        _tiled_join(left, right, ["bucket"])
        .filter(col("left_id") < col("right_id"))
        .filter(
            least("left_size", "right_size") / greatest("left_size", "right_size")
            >= min_jaccard
        )
        .drop("bucket")
        .distinct()
    )


def _verify_candidate_pairs(
    candidates: DataFrame, memberships: DataFrame, min_jaccard: float
) -> DataFrame:
    jaccard = col("common") / (col("left_size") + col("right_size") - col("common"))
    return (
        candidates.join(memberships.withColumnRenamed("set_id", "left_id"), "left_id")
        .join(
            memberships.withColumnRenamed("set_id", "right_id"), ["right_id", "item_id"]
        )
        .groupBy(candidates.columns)
        .agg(count("*").alias("common"))
        .select(
            "left_id",
            "right_id",
            "left_copies",
            "right_copies",
            "common",
            jaccard.alias("overlap"),
        )
        .filter(col("overlap") >= min_jaccard)
    )


def _expand_duplicate_sets(canonical_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand each pair of canonical sets into all pairs of the original sets they represent."""
    canonical_pairs = canonical_pairs.toDF(
        "left_set", "right_set", "left_rows", "right_rows", "common", "overlap"
    )
    left = canonical_pairs.join(members.toDF("left_set", "left_id"), "left_set")
    right = canonical_pairs.drop("common", "overlap").join(
        members.toDF("right_set", "right_id"), "right_set"
    )
    pairs = _tiled_join(left, right, ["left_set", "right_set"])
    is_unique_pair = (col("left_set") != col("right_set")) | (
        col("left_id") < col("right_id")
    )
    min_id = least("left_id", "right_id")
    max_id = greatest("left_id", "right_id")
    return pairs.filter(is_unique_pair).select(
        min_id.alias("left_id"), max_id.alias("right_id"), "common", "overlap"
    )


def _tiled_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join on ``join_keys``, salting each key to split its ``left_rows`` x ``right_rows`` pairs into bounded tiles."""
    left_salts, right_salts = (
        ceil(col(f"{side}_rows") / SETS_PER_TILE_SIDE) for side in ("left", "right")
    )
    left = left.withColumns(
        {
            "down": hash_bucket(left_salts, "left_id"),
            "across": explode_buckets(right_salts),
        }
    )
    right = right.withColumns(
        {
            "down": explode_buckets(left_salts),
            "across": hash_bucket(right_salts, "right_id"),
        }
    )
    return left.join(right, [*join_keys, "down", "across"]).drop(
        "down", "across", "left_rows", "right_rows"
    )
