"""Exact co-occurrence counts for items in baskets.

A self-join on the basket would emit a quadratic number of rows. Instead, baskets are shuffled as short
arrays and pairs are accumulated directly in a per-task count matrix, so any basket size is supported.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_list, desc, floor, struct

from marquee.functions.numeric import TIE_DECIMALS, number_array
from marquee.operators.joins import NARROW_ROW_BYTES, lookup
from marquee.operators.ranking import number_rows
from marquee.operators.sizing import chunk_count, task_count
from marquee.operators.tiling import (
    apply_per_tile,
    repartition_by_tile,
    explode_buckets,
    hash_bucket,
)
from marquee.workspace import materialize, materialize_with_count

ITEMS_PER_SEGMENT = 1_024
ENTRIES_PER_TILE = 2_000_000
TRIPLES_PER_TILE = 1_000_000
SEGMENTS_PER_SHARE = 16

_LEAST_ENTRIES_PER_BITMAP = 40_000
# Chunk size: the number of items, increments or bitmap words a task processes at a time.
_STEP = 1 << 17
# Cosine similarities within this tolerance may be treated as ties, so pruning must keep both.
_COSINE_SLACK = 2 * 10.0**-TIE_DECIMALS


class Baskets(NamedTuple):
    """Baskets filtered to frequent items, which are indexed from 0 in descending order of frequency."""

    items: DataFrame
    """``(item, item_id, basket_count)``"""
    entries: DataFrame
    """``(basket_id, item, basket_count)``"""
    item_count: int
    segment_entries: list[int]
    """The number of entries in each segment of ``ITEMS_PER_SEGMENT`` consecutive items."""
    min_count: int

    def described(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Add ``<column>_id`` and ``<column>_count`` for each of the given item index columns."""
        for column in columns:
            item_lookup = self.items.toDF(column, f"{column}_id", f"{column}_count")
            rows = lookup(
                rows,
                item_lookup,
                column,
                self.item_count * NARROW_ROW_BYTES,
                "left",
                costly_rows=True,
            )
        return rows


def build_frequent_baskets(basket_items: DataFrame, min_count: int) -> Baskets:
    """Index distinct ``(basket_id, item_id)`` rows, dropping items too rare for any itemset to reach ``min_count``."""
    counts = basket_items.groupBy("item_id").agg(F.count("*").alias("basket_count"))
    ranked = number_rows(
        counts.filter(col("basket_count") >= min_count),
        [desc("basket_count"), "item_id"],
    )
    items = ranked.select((col("rank_no") - 1).alias("item"), "item_id", "basket_count")
    by_segment = items.groupBy(floor(col("item") / ITEMS_PER_SEGMENT))
    segment_stats = sorted(
        by_segment.agg(F.count("*"), F.sum("basket_count")).collect()
    )
    item_count = sum(count for _, count, _ in segment_stats)
    entries = lookup(
        basket_items, items, "item_id", item_count * NARROW_ROW_BYTES
    ).drop("item_id")
    return Baskets(
        items, entries, item_count, [total for _, _, total in segment_stats], min_count
    )


def frequent_pairs(baskets: Baskets, nearest: int | None = None) -> DataFrame:
    """Return ``(first, second, together)`` for item pairs ``first < second`` in at least ``min_count`` baskets.

    Each basket is split by item segment, and each task counts one segment pair. Skewed segment pairs,
    which hold the popular items, are salted by basket and their partial counts are summed afterwards.

    If ``nearest`` is set, unsalted tiles (whose counts are final) prune pairs where both items have that many
    neighbours with higher cosine similarity. Each item's top ``nearest`` neighbours, including ties, are always kept.
    """
    width = ITEMS_PER_SEGMENT
    min_count = baskets.min_count

    def count_tile(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        _, first_segment, second_segment, salt_count = (part.as_py() for part in key)
        counts, first_totals, second_totals = _count_pairs(
            batches, width, first_segment == second_segment
        )
        # Select only the observed items, so a sparse tile never touches most of its matrix.
        rows = np.flatnonzero(first_totals)
        columns = np.flatnonzero(second_totals)
        counts = counts[np.ix_(rows, columns)]
        first_totals = first_totals[rows]
        second_totals = second_totals[columns]
        keep_mask = counts >= (min_count if salt_count == 1 else 1)
        if (
            nearest
            and salt_count == 1
            and np.count_nonzero(keep_mask) > nearest * width
        ):
            keep_mask &= _top_k_mask(
                counts * keep_mask / np.sqrt(np.outer(first_totals, second_totals)),
                nearest,
            )
        first, second = np.nonzero(keep_mask)
        pair_counts = counts[first, second]
        first = rows[first] + first_segment * width
        second = columns[second] + second_segment * width
        yield pa.record_batch(
            {"first": first, "second": second, "together": pair_counts}
        ).filter(first < second)

    return (
        _build_tiled_segment_pairs(baskets)
        .groupBy("tile", "first_segment", "second_segment", "salts")
        .applyInArrow(count_tile, "first bigint, second bigint, together bigint")
        .groupBy("first", "second")
        .agg(F.sum("together").alias("together"))
        .filter(col("together") >= min_count)
    )


def frequent_triples(baskets: Baskets, pairs: DataFrame) -> DataFrame:
    """Return ``(first, second, third, together)`` for ascending item triples in at least ``min_count`` baskets.

    A triple is a candidate only if all three of its pairs are in the frequent ``pairs``. Candidates are
    counted by intersecting the item bitmaps, one block of baskets at a time.
    """
    item_cols = ["first", "second", "third"]
    edges = pairs.select("first", "second")
    triangles = edges.join(edges.toDF("second", "third"), "second").join(
        edges.toDF("first", "third"), ["first", "third"]
    )
    candidates, candidate_count = materialize_with_count(
        triangles.select(item_cols), "triples"
    )
    shards = chunk_count(candidate_count, TRIPLES_PER_TILE)
    blocks = task_count(
        pairs.sparkSession,
        sum(baskets.segment_entries),
        _LEAST_ENTRIES_PER_BITMAP,
        ENTRIES_PER_TILE,
    )
    tile = col("shard") * blocks + col("block")
    entries = baskets.entries.withColumns(
        {"block": hash_bucket(blocks, "basket_id"), "shard": explode_buckets(shards)}
    )
    candidates = candidates.withColumns(
        {
            "block": explode_buckets(blocks),
            "shard": hash_bucket(shards, struct(*item_cols)),
        }
    )
    counts = apply_per_tile(
        entries.select(tile.alias("tile"), "basket_id", "item"),
        candidates.select(tile.alias("tile"), *item_cols),
        blocks * shards,
        _count_triples,
        "first bigint, second bigint, third bigint, together bigint",
    )
    return (
        counts.groupBy(item_cols)
        .agg(F.sum("together").alias("together"))
        .filter(col("together") >= baskets.min_count)
    )


def _build_tiled_segment_pairs(baskets: Baskets) -> DataFrame:
    """Build one row per basket and segment pair, partitioned by tile, with item arrays ``first`` and ``second``.

    Each item is packed into one integer that encodes its offset in the segment and its basket count.
    """
    width = ITEMS_PER_SEGMENT
    segments = baskets.entries.groupBy(
        "basket_id", floor(col("item") / width).cast("int")
    ).agg(collect_list(col("basket_count") * width + col("item") % width))
    salt_counts = [
        chunk_count(entry_count, ENTRIES_PER_TILE)
        for entry_count in baskets.segment_entries
    ]
    tile_offsets = list(
        accumulate(
            (count * (segment + 1) for segment, count in enumerate(salt_counts)),
            initial=0,
        )
    )
    salt_count, tile_offset = (
        number_array(arr, "int")[col("second_segment")]
        for arr in (salt_counts, tile_offsets)
    )
    tile = (
        tile_offset
        + col("first_segment") * salt_count
        + hash_bucket(salt_count, "basket_id")
    )
    pairs = _pair_basket_segments(
        materialize(segments.toDF("basket_id", "segment", "items"), "basket-parts")
    )
    return repartition_by_tile(
        pairs.withColumns({"tile": tile, "salts": salt_count}).drop("basket_id"),
        tile_offsets[-1],
    )


def _pair_basket_segments(segments: DataFrame) -> DataFrame:
    """Self-join the segments of each basket. Baskets with many segments are salted by first segment to limit skew."""
    salt_counts = segments.groupBy("basket_id").agg(
        ceil(F.count("*") / SEGMENTS_PER_SHARE).cast("int").alias("shares")
    )
    wide_baskets, wide_count = materialize_with_count(
        salt_counts.filter("shares > 1"), "wide-baskets"
    )
    segments = lookup(
        segments, wide_baskets, "basket_id", wide_count * NARROW_ROW_BYTES, "left"
    ).fillna(1, ["shares"])
    first_df, second_df = (
        segments.select("basket_id", salt, "segment", "items").toDF(
            "basket_id", "share", f"{side}_segment", side
        )
        for side, salt in (
            ("first", hash_bucket(col("shares"), "segment")),
            ("second", explode_buckets(col("shares"))),
        )
    )
    pairs = first_df.join(second_df.hint("merge"), ["basket_id", "share"]).drop("share")
    return pairs.filter(col("first_segment") <= col("second_segment"))


def _count_pairs(
    batches: Iterator[pa.RecordBatch], width: int, same_segment: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's co-occurrence matrix and the basket counts of its row and column items."""
    counts = np.zeros((width, width), np.int64)
    first_totals = np.zeros(width)
    second_totals = np.zeros(width)
    for batch in _slice_batches(batches):
        rows = _unpack_items(batch["first"], first_totals)
        columns = _unpack_items(batch["second"], second_totals)
        basket_idx = pc.list_parent_indices(batch["first"]).to_numpy()
        sizes = batch["second"].value_lengths().to_numpy()
        ends = np.cumsum(sizes)[basket_idx]
        # Within one segment, pair each item only with later items in the basket; the matrix is symmetrised below.
        starts = (
            np.arange(1, len(rows) + 1) if same_segment else ends - sizes[basket_idx]
        )
        _increment_counts(counts, rows, columns, starts, ends - starts)
    return (counts + counts.T if same_segment else counts), first_totals, second_totals


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``_STEP`` items each, since a batch of large baskets can hold millions."""
    for batch in batches:
        sizes = sum(
            batch[side].value_lengths().to_numpy() for side in ("first", "second")
        )
        split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // _STEP)) + 1
        for start, end in pairwise([0, *split_points.tolist(), batch.num_rows]):
            yield batch.slice(start, end - start)


def _unpack_items(packed_items: pa.ListArray, totals: np.ndarray) -> np.ndarray:
    """Return each item's offset in its segment, and write its basket count to ``totals`` in place."""
    item_totals, offsets = np.divmod(packed_items.flatten().to_numpy(), len(totals))
    totals[offsets] = item_totals
    return offsets


def _increment_counts(
    counts: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> None:
    """In each row ``rows[i]`` of ``counts``, increment the cells ``columns[starts[i] : starts[i] + lengths[i]]``."""
    split_points = np.flatnonzero(np.diff(np.cumsum(lengths) // _STEP)) + 1
    for chunk in np.split(np.arange(len(rows)), split_points):
        repeats = lengths[chunk]
        positions = np.repeat(
            starts[chunk] - np.cumsum(repeats) + repeats, repeats
        ) + np.arange(repeats.sum())
        np.add.at(
            counts.reshape(-1),
            np.repeat(rows[chunk] * len(counts), repeats) + columns[positions],
            1,
        )


def _top_k_mask(similarities: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the cells in the top ``k`` of their row or column, including ties."""
    row_thresholds, column_thresholds = (
        np.partition(matrix, -k, axis=1)[:, -k]
        for matrix in (similarities, similarities.T)
    )
    return (
        similarities
        >= np.minimum.outer(row_thresholds, column_thresholds) - _COSINE_SLACK
    )


def _count_triples(entries: pa.Table, candidates: pa.Table) -> pa.Table:
    candidates = candidates.drop_columns("tile")
    triples = np.column_stack([column.to_numpy() for column in candidates.columns])
    items = entries["item"].to_numpy()
    basket_ids, bit_idx = np.unique(
        entries["basket_id"].to_numpy(), return_inverse=True
    )
    bitmaps = np.zeros(
        (
            max(items.max(initial=0), triples.max(initial=0)) + 1,
            len(basket_ids) // 64 + 1,
        ),
        np.uint64,
    )
    np.bitwise_or.at(
        bitmaps,
        (items, bit_idx // 64),
        np.uint64(1) << (bit_idx % 64).astype(np.uint64),
    )
    chunks = np.array_split(triples, triples.size * bitmaps.shape[1] // _STEP + 1)
    intersections = (np.bitwise_and.reduce(bitmaps[chunk], axis=1) for chunk in chunks)
    triple_counts = np.concatenate(
        [np.bitwise_count(words).sum(axis=1, dtype=np.int64) for words in intersections]
    )
    return candidates.append_column("together", pa.array(triple_counts)).filter(
        triple_counts > 0
    )
