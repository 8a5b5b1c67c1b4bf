"""Exact top-k search by dot product, without materializing the full cross join.

Items are split into shards (:mod:`vector_shards`) and each shard's queries into blocks. A task multiplies one block by
its shard and keeps ``k`` matches per query. Each query first probes the shard with the highest score upper bound. Other
shards are pruned unless their norm and direction bounds could still beat its k-th match (Teflioudi, Gemulla and
Mykytiuk, SIGMOD 2015). A shard is replicated once per query block that probes it, and skipped if there are none.
Blocks are sized by both query count and excluded pair count, so long exclusion lists produce smaller blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    desc,
    get,
    lit,
    sort_array,
    struct,
)

from marquee.functions.numeric import number_array
from marquee.operators.joins import NARROW_ROW_BYTES, lookup
from marquee.operators.least_squares import to_single_precision
from marquee.operators.ranking import top_k_per_group
from marquee.operators.sizing import chunk_count, task_count
from marquee.operators.tiling import apply_per_tile, explode_buckets, hash_bucket
from marquee.operators.vector_shards import (
    ShardBounds,
    compute_shard_bounds,
    shard_by_direction,
    shard_by_norm,
)
from marquee.workspace import materialize

ITEMS_PER_SHARD = 16_384
QUERIES_PER_BLOCK = 65_536
EXCLUDED_PER_BLOCK = 2_000_000

_MATCH_SCHEMA = "query_id bigint, rank_no int, item_id bigint, score float"
_LEAST_QUERIES_PER_BLOCK = 512
# Scores are computed in chunks of this size so that they fit in the CPU cache.
_SCORES_PER_STRIP = 1 << 17


class Vectors(NamedTuple):
    """Rows of ``(id, vector)`` with unique ids, and an upper bound on the row count."""

    rows: DataFrame
    size: int


class _Exclusions(NamedTuple):
    """Rows of ``(id, shard, excluded)``, and the number of excluded pairs in each shard."""

    lists: DataFrame
    pair_counts: Mapping[int, int]


def find_top_k_matches(
    queries: Vectors,
    items: Vectors,
    k: int,
    excluded: DataFrame | None = None,
    by_direction: bool = False,
) -> DataFrame:
    """Return each query's top ``k`` items as ``(query_id, rank_no, item_id, score)``, breaking ties by smallest id.

    ``excluded`` holds any number of ``(query_id, item_id)`` pairs that must not be returned.
    ``by_direction`` shards by direction, which gives the same result and is cheaper when items have equal norms.
    Raises an error if a score cannot be represented as a float.
    """
    if items.size <= ITEMS_PER_SHARD:
        probes, single_shard = (
            side.rows.withColumn("shard", lit(0)) for side in (queries, items)
        )
        sharded = Vectors(single_shard, items.size)
        return _search_shards(
            probes,
            {0: queries.size},
            sharded,
            k,
            _prepare_exclusions(excluded, sharded),
        )

    if by_direction:
        sharded_df = materialize(
            shard_by_direction(items.rows, items.size, ITEMS_PER_SHARD), "shards"
        )
    else:
        sharded_df = shard_by_norm(items.rows, ITEMS_PER_SHARD)
    sharded, bounds = Vectors(sharded_df, items.size), compute_shard_bounds(sharded_df)
    exclusions = _prepare_exclusions(excluded, sharded)

    def search(query_df: DataFrame, is_first: bool) -> DataFrame:
        probes = materialize(_build_shard_probes(query_df, bounds, is_first), "probes")
        return _search_shards(
            probes,
            dict(probes.groupBy("shard").count().collect()),
            sharded,
            k,
            exclusions,
        )

    first_pass = materialize(search(queries.rows, is_first=True), "first-matches")
    thresholds = first_pass.filter(col("rank_no") == k).select(
        col("query_id").alias("id"), col("score").alias("bar")
    )
    second_pass = search(
        queries.rows.join(thresholds, "id", "left").fillna(-np.inf, ["bar"]),
        is_first=False,
    )
    return top_k_per_group(
        first_pass.union(second_pass), ["query_id"], [desc("score"), "item_id"], k
    )


def group_matches_by_query(matches: DataFrame) -> DataFrame:
    """Return ``(query_id, item_ids)`` with each query's matches (at most ``k``) in an array ordered by rank."""
    sorted_matches = sort_array(collect_list(struct("rank_no", "item_id")))
    return matches.groupBy("query_id").agg(sorted_matches["item_id"].alias("item_ids"))


def _build_shard_probes(
    queries: DataFrame, bounds: ShardBounds, is_first: bool
) -> DataFrame:
    """Pair each query with the shards to search.

    The first pass selects the shard with the highest score upper bound. The second selects all other
    shards whose bound reaches the query's score threshold, ``bar``.
    """

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if bounds.shards.size else ():
            chunk_size = chunk_count(_SCORES_PER_STRIP, bounds.shards.size)
            for chunk in (
                batch.slice(start, chunk_size)
                for start in range(0, batch.num_rows, chunk_size)
            ):
                upper_bounds = bounds.best_possible(_to_matrix(chunk["vector"]))
                is_best = np.arange(bounds.shards.size) == upper_bounds.argmax(
                    axis=1, keepdims=True
                )
                probe_mask = (
                    is_best
                    if is_first
                    else ~is_best & (upper_bounds >= chunk["bar"].to_numpy()[:, None])
                )
                rows, columns = np.nonzero(probe_mask)
                yield chunk.select(["id", "vector"]).take(rows).append_column(
                    "shard", pa.array(bounds.shards[columns])
                )

    return queries.mapInArrow(
        generate_probes,
        f"id bigint, vector {dict(queries.dtypes)['vector']}, shard int",
    )


def _prepare_exclusions(
    excluded: DataFrame | None, items: Vectors
) -> _Exclusions | None:
    """Group and count the excluded pairs once, for reuse by every search over these shards."""
    if excluded is None:
        return None
    item_shards = items.rows.select(col("id").alias("item_id"), "shard")
    per_shard = (
        lookup(excluded, item_shards, "item_id", items.size * NARROW_ROW_BYTES)
        .groupBy(col("query_id").alias("id"), "shard")
        .agg(collect_set("item_id").alias("excluded"))
    )
    id_lists = materialize(per_shard, "excluded")
    return _Exclusions(
        id_lists,
        dict(id_lists.groupBy("shard").agg(F.sum(F.size("excluded"))).collect()),
    )


def _search_shards(
    probes: DataFrame,
    probe_counts: Mapping[int, int],
    items: Vectors,
    k: int,
    exclusions: _Exclusions | None,
) -> DataFrame:
    counts = np.array(
        [
            probe_counts.get(shard, 0)
            for shard in range(max(probe_counts, default=0) + 1)
        ]
    )
    num_tasks = task_count(
        probes.sparkSession, counts.sum(), _LEAST_QUERIES_PER_BLOCK, QUERIES_PER_BLOCK
    )
    block_counts = np.ceil(counts / chunk_count(counts.sum(), num_tasks)).astype(int)
    if exclusions is None:
        probes = probes.withColumn("excluded", lit(None).cast("array<bigint>"))
    else:
        probes = probes.join(exclusions.lists.hint("merge"), ["id", "shard"], "left")
        min_blocks = [
            chunk_count(exclusions.pair_counts.get(shard, 0), EXCLUDED_PER_BLOCK)
            for shard in range(len(counts))
        ]
        block_counts = np.maximum(block_counts, np.minimum(min_blocks, counts))
    num_blocks, first_tile = (
        get(number_array(values, "int"), "shard")
        for values in (block_counts, block_counts.cumsum() - block_counts)
    )
    query_side = probes.select(
        (first_tile + hash_bucket(num_blocks, "id")).alias("tile"),
        "id",
        "vector",
        "excluded",
    )
    replicas = items.rows.filter(num_blocks > 0).withColumn(
        "block", explode_buckets(num_blocks)
    )
    item_side = replicas.select(first_tile + col("block"), "id", "vector").toDF(
        "tile", "item_id", "item_vector"
    )
    return apply_per_tile(
        query_side,
        item_side,
        int(block_counts.sum()),
        lambda a, b: _top_k_in_tile(a, b, k),
        _MATCH_SCHEMA,
    )


def _top_k_in_tile(queries: pa.Table, items: pa.Table, k: int) -> pa.Table:
    items = items.sort_by("item_id")
    item_ids = items["item_id"].to_numpy()
    top_indices = np.zeros((queries.num_rows, min(k, items.num_rows)), np.intp)
    top_scores = np.zeros(top_indices.shape, np.float32)
    if top_indices.size:
        query_matrix = _to_matrix(queries["vector"])
        item_matrix = _to_matrix(items["item_vector"]).T.copy()
        chunk_size = max(1, _SCORES_PER_STRIP // items.num_rows)
        for start in range(0, queries.num_rows, chunk_size):
            scores = to_single_precision(
                query_matrix[start : start + chunk_size] @ item_matrix
            )
            _mask_excluded_items(
                scores, queries["excluded"].slice(start, chunk_size), item_ids
            )
            _fill_top_k(
                scores,
                top_indices[start : start + chunk_size],
                top_scores[start : start + chunk_size],
            )
    rows, ranks = np.nonzero(top_scores > -np.inf)
    return pa.table(
        {
            "query_id": queries["id"].to_numpy()[rows],
            "rank_no": (ranks + 1).astype(np.int32),
            "item_id": item_ids[top_indices[rows, ranks]],
            "score": top_scores[rows, ranks],
        }
    )


def _mask_excluded_items(
    scores: np.ndarray, excluded: pa.ChunkedArray, item_ids: np.ndarray
) -> None:
    """Set the scores of each row's excluded items to ``-inf``. Only this chunk's exclusion lists are flattened."""
    if excluded.null_count < len(excluded):
        id_lists = excluded.combine_chunks()
        scores[
            pc.list_parent_indices(id_lists).to_numpy(),
            np.searchsorted(item_ids, id_lists.flatten().to_numpy()),
        ] = -np.inf


def _fill_top_k(
    scores: np.ndarray, top_indices: np.ndarray, top_scores: np.ndarray
) -> None:
    """Fill ``top_indices`` and ``top_scores`` by rank. For small k, repeated argmax is faster than a partial sort."""
    rows = np.arange(len(scores))
    for rank in range(top_indices.shape[1]):
        best_indices = scores.argmax(axis=1)
        top_indices[:, rank], top_scores[:, rank] = (
            best_indices,
            scores[rows, best_indices],
        )
        scores[rows, best_indices] = -np.inf


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
