"""Prefix-filter blocking: assign shingle sets to small blocks so that any two similar sets share a block.

Shingles are ordered globally, rarest first. Two sets with Jaccard similarity ``t`` share a shingle within
their prefixes of length ``n - ceil(t * n) + 1`` (Chaudhuri, Ganti and Kaushik, ICDE 2006). Each shingle maps
to one block, keyed by the smallest id of the sets containing it, and a set is assigned to the blocks of its
prefix shingles. Sets with enough unique shingles therefore get no block, and boilerplate sorts last, so it
generates no candidate pairs. The guarantee holds for any consistent order, so approximate frequencies can
increase run time but never cause a missed match.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_xor,
    col,
    count,
    desc,
    inline,
    size,
    xxhash64,
    zeroifnull,
)

from marquee.llm.batches import map_blocks, lengths_to_offsets, find_run_starts
from marquee.llm.frames import top_k_by_count, get_shuffle_partitions
from marquee.llm.words import shingle_hashes, split_words
from marquee.operators.sizing import chunk_count
from marquee.workspace import materialize

POSTINGS_PER_BUCKET = 3_000_000

# The most frequent shingles are resolved map-side so that hot keys cannot skew a bucket.
MOST_COMMON_SHINGLES = 1_000_000
LEAST_COMMON_HOLDERS = 256
_LEAST_HOLDERS_IN_BLOCK = 4
_AFTER_ALL_COUNTED = 1 << 48

_SHARED_COLUMNS = ["set_id", "shingle", "rank", "block"]


def compute_shingle_sets(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the 64-bit set id and the shingle set of each text, after ASCII lowercasing."""
    hashes, offsets = shingle_hashes(split_words(pc.ascii_lower(texts)), width)
    sorted_hashes = (np.sort(hashes[start:end]) for start, end in pairwise(offsets))
    sets = [
        np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
        for values in sorted_hashes
    ]
    return (
        np.array(
            [xxhash.xxh3_64_intdigest(shingle_set) for shingle_set in sets], np.uint64
        ).view(np.int64),
        sets,
    )


def summarize_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return ``(doc_id, row_key, set_id, n_shingles)`` for each ``(doc_id, row_key, text)`` row.

    The first row of each batch also lists the batch's frequent shingles (``common``), the number of sets
    containing each one (``holders``) and the smallest id among those sets (``least``).
    """

    def summarize_batch(batch: pa.RecordBatch) -> list:
        set_ids, sets = compute_shingle_sets(batch["text"], width)
        postings, posting_set_ids = _flatten_postings(set_ids, sets)
        shingles, frequencies = np.unique(postings, return_counts=True)
        is_frequent = frequencies >= _LEAST_HOLDERS_IN_BLOCK
        frequent_indices = np.flatnonzero(
            pc.is_in(postings, pa.array(shingles[is_frequent]))
        )
        min_set_ids = posting_set_ids[
            frequent_indices[
                np.unique(postings[frequent_indices], return_index=True)[1]
            ]
        ]
        list_columns = (
            [values, *[None] * (len(sets) - 1)]
            for values in (shingles[is_frequent], frequencies[is_frequent], min_set_ids)
        )
        return [
            batch["doc_id"],
            batch["row_key"],
            set_ids,
            [len(shingle_set) for shingle_set in sets],
            *list_columns,
        ]

    base_schema = "doc_id bigint, row_key bigint, set_id bigint, n_shingles bigint"
    return map_blocks(
        texts,
        summarize_batch,
        f"{base_schema}, common array<bigint>, holders array<bigint>, least array<bigint>",
    )


def assign_blocks(
    texts: DataFrame, summaries: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return ``(set_id, n_shingles, n_shared, twin_id, block)`` for each block that a set is assigned to.

    ``summaries`` is the output of :func:`summarize_shingle_sets` for ``texts``. Sets share a ``twin_id`` if they are the
    same size and differ only in shingles found in no other set; ``n_shared`` counts the remaining shingles.
    """
    n_postings = summaries.agg(zeroifnull(F.sum("n_shingles"))).first()[0]
    n_buckets = max(
        get_shuffle_partitions(texts.sparkSession),
        chunk_count(n_postings, POSTINGS_PER_BUCKET),
    )
    postings = _build_bucketed_postings(
        texts, width, _find_common_shingles(summaries), n_buckets
    ).repartitionById(n_buckets, "bucket")
    shared = postings.groupBy("bucket").applyInArrow(
        _find_shared_shingles, ", ".join(f"{name} bigint" for name in _SHARED_COLUMNS)
    )
    digest = bit_xor(xxhash64("shingle"))
    runs = shared.groupBy("set_id", "rank", "block").agg(
        count("*").alias("count"), digest.alias("digest")
    )
    set_window = Window.partitionBy("set_id")
    suffix_size = F.sum("count").over(set_window.orderBy(desc("rank"), desc("block")))
    assignments = runs.join(
        summaries.select("set_id", "n_shingles").distinct(), "set_id"
    ).select(
        "set_id",
        "n_shingles",
        F.sum("count").over(set_window).alias("n_shared"),
        xxhash64("n_shingles", bit_xor("digest").over(set_window)).alias("twin_id"),
        "block",
        (
            suffix_size * threshold.denominator
            >= col("n_shingles") * threshold.numerator
        ).alias("is_early"),
    )
    return assignments.filter("is_early").drop("is_early").distinct()


def _flatten_postings(
    set_ids: np.ndarray, sets: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the distinct sets into parallel arrays of shingles and set ids, ordered by set id."""
    unique_ids, first_indices = np.unique(set_ids, return_index=True)
    return np.concatenate([sets[i] for i in first_indices]), np.repeat(
        unique_ids, [len(sets[i]) for i in first_indices]
    )


def _find_common_shingles(summaries: DataFrame) -> pa.Table:
    """Collect the most frequent shingles as an Arrow table of ``(common, rank, block)``."""
    batch_counts = summaries.select(inline(arrays_zip("common", "holders", "least")))
    totals = batch_counts.groupBy("common").agg(
        F.sum("holders").alias("holders"), F.min("least").alias("block")
    )
    frequent = materialize(
        totals.filter(col("holders") >= LEAST_COMMON_HOLDERS), "common-shingles"
    )
    rank = (col("holders") + _AFTER_ALL_COUNTED).alias("rank")
    return (
        top_k_by_count(frequent, "common", "holders", MOST_COMMON_SHINGLES)
        .select("common", rank, "block")
        .toArrow()
    )


def _build_bucketed_postings(
    texts: DataFrame, width: int, common_shingles: pa.Table, n_buckets: int
) -> DataFrame:
    """Build one row of postings per batch and bucket, run-length encoding the set ids of rare shingles.

    A rare shingle is identified by its bucket plus 32 hash bits. A common shingle is bucketed by set id instead,
    which co-locates copies of the same set, and carries its precomputed rank and block.
    """
    common_broadcast = texts.sparkSession.sparkContext.broadcast(common_shingles)

    def build_postings(batch: pa.RecordBatch) -> list:
        shingles, set_ids = _flatten_postings(
            *compute_shingle_sets(batch["text"], width)
        )
        common_indices = pc.index_in(shingles, common_broadcast.value["common"])
        is_rare = common_indices.is_null().to_numpy(zero_copy_only=False)
        common_columns = [
            column.to_numpy()
            for column in common_broadcast.value.take(common_indices.drop_null())
        ]
        bucket, keys, rare_set_ids = _sort_by_bucket(
            shingles[is_rare] >> 32,
            n_buckets,
            shingles[is_rare].astype(np.int32),
            set_ids[is_rare],
        )
        run_starts = find_run_starts(bucket, rare_set_ids)
        return [
            np.arange(n_buckets, dtype=np.int32),
            *_to_bucket_lists(n_buckets, bucket, keys),
            *_to_bucket_lists(
                n_buckets,
                bucket[run_starts],
                rare_set_ids[run_starts],
                np.diff(run_starts, append=len(keys)).astype(np.int32),
            ),
            *_to_bucket_lists(
                n_buckets,
                *_sort_by_bucket(
                    set_ids[~is_rare], n_buckets, set_ids[~is_rare], *common_columns
                ),
            ),
        ]

    rare_schema = "shingles array<int>, owners array<bigint>, counts array<int>"
    common_schema = ", ".join(
        f"common_{name} array<bigint>" for name in _SHARED_COLUMNS
    )
    postings = map_blocks(
        texts.select("text"),
        build_postings,
        f"bucket int, {rare_schema}, {common_schema}",
    )
    return postings.filter(size("owners") + size("common_set_id") > 0)


def _sort_by_bucket(
    keys: np.ndarray, n_buckets: int, *columns: np.ndarray
) -> list[np.ndarray]:
    bucket = (keys % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(bucket, kind="stable")
    return [column[order] for column in (bucket, *columns)]


def _to_bucket_lists(
    n_buckets: int, bucket: np.ndarray, *columns: np.ndarray
) -> list[pa.ListArray]:
    offsets = lengths_to_offsets(np.bincount(bucket, minlength=n_buckets))
    return [pa.ListArray.from_arrays(offsets, column) for column in columns]


def _find_shared_shingles(bucket: pa.Table) -> pa.Table:
    """Return ``_SHARED_COLUMNS`` for each posting in the bucket whose shingle occurs in more than one set."""
    shingles, set_ids, run_lengths, *common_columns = (
        pc.list_flatten(column).to_numpy() for column in bucket.columns[1:]
    )
    order = np.argsort(shingles)
    frequencies = np.diff(find_run_starts(shingles[order]), append=len(order))
    repeated_indices = order[np.repeat(frequencies > 1, frequencies)]
    shingles, set_ids = _deduplicate_rows(
        shingles[repeated_indices], np.repeat(set_ids, run_lengths)[repeated_indices]
    )
    run_starts = find_run_starts(shingles)
    frequencies = np.diff(run_starts, append=len(shingles))
    ranks = np.repeat(frequencies, frequencies)
    blocks = np.repeat(set_ids[run_starts], frequencies)
    rare_columns = (
        set_ids,
        shingles.astype(np.int64) << 32 | bucket["bucket"][0].as_py(),
        ranks,
        blocks,
    )
    columns = [
        np.concatenate([rare[ranks > 1], common])
        for rare, common in zip(rare_columns, _deduplicate_rows(*common_columns))
    ]
    return pa.table(columns, names=_SHARED_COLUMNS)


def _deduplicate_rows(
    first: np.ndarray, second: np.ndarray, *others: np.ndarray
) -> list[np.ndarray]:
    """Sort and deduplicate rows by the first two columns."""
    order = np.lexsort((second, first))
    unique_indices = order[find_run_starts(first[order], second[order])]
    return [column[unique_indices] for column in (first, second, *others)]
