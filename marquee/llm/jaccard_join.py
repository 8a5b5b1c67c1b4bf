"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Shingle sets are assigned to blocks with no false negatives (:mod:`shingle_blocks`). Each tile of a block is indexed
by a count-vector R-tree (:mod:`count_tree`), and candidate pairs that pass its overlap bound are verified against
the full sets.

Duplicate groups are collapsed first. Documents with identical sets share one representative in the search, as do
twins (``twin_id``): sets that differ only in shingles unique to each, such as copies of a page with different dates.
A tile emits one row per set rather than per pair, so any remaining large cluster is split across many bounded tasks
and produces little output.

Shingles and sets are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    isnull,
    log,
    min_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from marquee.llm.batches import Record, map_blocks
from marquee.llm.count_tree import (
    CountTree,
    build_count_vectors,
    compute_intersection_sizes,
    meets_jaccard_threshold,
)
from marquee.llm.frames import (
    adaptive_join,
    row_key,
    settled,
    make_unique_column_name,
    sanitise_text,
    drop_rows_by_key,
)
from marquee.llm.shingle_blocks import (
    assign_blocks,
    summarize_shingle_sets,
    compute_shingle_sets,
)
from marquee.llm.tiles import map_tiles, with_split_counts
from marquee.llm.words import SHINGLE_WORDS
from marquee.operators.components import connected_components
from marquee.workspace import materialize

# Per-set overhead added to the shingle count when sizing tiles. Bounds the number of sets, and hence pairs, per tile.
_WEIGHT_PER_SET = 512


@dataclass(frozen=True)
class JoinSettings:
    """``threshold`` and ``width`` determine which documents match. The other two settings only affect performance."""

    threshold: Fraction = Fraction(3, 4)
    width: int = SHINGLE_WORDS
    groups: int = 64
    shingles_per_piece: int = 1 << 19

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.width, self.groups, self.shingles_per_piece) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1] and the other settings must be positive"
            )
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator()
        )


def cluster_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, n_links)`` for each ``(doc_id, text)`` row.

    ``component_id`` is the minimum id in the row's connected component, and ``n_links`` counts the other rows that
    match it. A text shorter than the shingle width forms one shingle. Texts that are null or have no words never
    match, and long texts are not truncated. Duplicate rows match each other, rows with a null id are matched like
    any other, and extra columns are ignored.
    """
    return settled(
        docs.sparkSession, "classes", lambda: _compute_clusters(docs, settings)
    ).drop("row_key", "label")


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one row per cluster found by :func:`cluster_near_duplicates`, preserving all columns.

    The row with the minimum id is kept; null ids sort last and ties are broken by a hash of the text. Rows
    without words never match, so they are all kept.
    """
    matched = settled(
        docs.sparkSession, "classes", lambda: _compute_clusters(docs, settings)
    ).filter("n_links > 0")
    canonical_key = min_by("row_key", struct(isnull("doc_id"), "doc_id", "row_key"))
    key_map = adaptive_join(
        matched, matched.groupBy("label").agg(canonical_key.alias("kept_key")), "label"
    )
    deduplicated = drop_rows_by_key(
        docs, key_map.filter("row_key != kept_key").select("row_key")
    )
    duplicate_keys = materialize(
        key_map.filter("row_key = kept_key")
        .groupBy("row_key")
        .count()
        .filter("count > 1"),
        "repeats",
    )
    return (
        deduplicated
        if duplicate_keys.isEmpty()
        else _drop_exact_duplicates(deduplicated, duplicate_keys.select("row_key"))
    )


def _drop_exact_duplicates(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Deduplicate rows with the same id and text, which no key distinguishes. Only rows in ``keys`` are shuffled."""
    key = make_unique_column_name(docs, "row_key")
    duplicates = adaptive_join(
        docs.withColumn(key, row_key()),
        keys.toDF(key),
        key,
        "left_semi",
        costly_rows=True,
    )
    return drop_rows_by_key(docs, keys).union(
        duplicates.dropDuplicates([key]).drop(key)
    )


def _compute_clusters(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    texts = docs.select(
        col("doc_id").cast("bigint"),
        row_key().alias("row_key"),
        sanitise_text().alias("text"),
    )
    summaries = materialize(summarize_shingle_sets(texts, settings.width), "sets")
    non_empty = summaries.filter("n_shingles > 0")
    sets = non_empty.groupBy("set_id").agg(
        count("*").alias("copies"),
        F.min("row_key").alias("row_key"),
        F.min("doc_id").alias("least_id"),
    )
    members = materialize(
        assign_blocks(texts, summaries, settings.width, settings.threshold), "blocks"
    )
    twins_match = meets_jaccard_threshold(
        settings.threshold, col("n_shared"), col("n_shingles"), col("n_shingles")
    )
    sets = sets.join(
        members.select("set_id", "twin_id", twins_match.alias("twins_link")).distinct(),
        "set_id",
        "left",
    )
    sets = materialize(sets.filter("copies > 1 OR twin_id IS NOT NULL"), "linkable")
    representatives = sets.groupBy("twin_id").agg(
        F.sum("copies").alias("rows"), F.min("row_key").alias("row_key")
    )
    edges = materialize(
        _search_blocks(texts, representatives, members, settings), "links"
    )
    return adaptive_join(
        summaries, _label_linked_sets(sets, representatives, edges), "set_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
        "row_key",
        "label",
    )


def _label_linked_sets(
    sets: DataFrame, representatives: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return ``(set_id, n_links, label, component_id)`` for sets whose rows have at least one match."""
    labels = connected_components(edges.select("twin_id", "root")).toDF(
        "twin_id", "label"
    )
    match_counts = (
        edges.groupBy("twin_id")
        .agg(F.sum("partners").alias("partners"))
        .join(labels, "twin_id")
    )
    twins_match = col("twins_link")
    matched = adaptive_join(
        sets,
        representatives.drop("row_key").join(match_counts, "twin_id", "left"),
        "twin_id",
        "left",
    ).select(
        "set_id",
        "least_id",
        coalesce("label", when(twins_match, col("twin_id")), "set_id").alias("label"),
        (
            when(twins_match, col("rows")).otherwise(col("copies"))
            - 1
            + zeroifnull("partners")
        ).alias("n_links"),
    )
    matched = matched.filter("n_links > 0")
    component_ids = matched.groupBy("label").agg(
        F.min("least_id").alias("component_id")
    )
    return adaptive_join(matched, component_ids, "label").drop("least_id")


def _search_blocks(
    texts: DataFrame,
    representatives: DataFrame,
    members: DataFrame,
    settings: JoinSettings,
) -> DataFrame:
    """Return ``(twin_id, root, partners)`` per tile: each set's local component root and number of matching rows."""
    members = materialize(_filter_by_set_size(members, settings.threshold), "members")
    members = with_split_counts(
        members, col("n_shingles") + _WEIGHT_PER_SET, settings.shingles_per_piece
    )
    preceding_window = (
        Window.partitionBy("twin_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assignments = members.withColumn(
        "earlier_blocks", collect_list("block").over(preceding_window)
    )

    def shingle_batch(batch: pa.RecordBatch) -> list:
        _, sets = compute_shingle_sets(batch["text"], settings.width)
        return [
            batch["twin_id"],
            batch["rows"],
            [shingles.tobytes() for shingles in sets],
        ]

    candidates = adaptive_join(
        texts,
        representatives.join(members, "twin_id", "left_semi"),
        "row_key",
        costly_rows=True,
    )
    shingled = map_blocks(
        candidates, shingle_batch, "twin_id bigint, rows bigint, shingles binary"
    ).dropDuplicates(["twin_id"])
    return map_tiles(
        assignments.join(shingled, "twin_id"),
        "twin_id",
        lambda left, right: _search_tile(left, right, settings),
        "twin_id bigint, root bigint, partners bigint",
    )


def _filter_by_set_size(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep members whose block has another set of similar size. This prunes a long text from its excerpts' blocks."""
    # Matching sets fall in the same or adjacent size bands.
    band = floor(log("n_shingles") / math.log(1.001 / threshold))
    members = members.select("twin_id", "n_shingles", "block").distinct()
    nearby_bands = explode(
        array(*(xxhash64("block", band + offset) for offset in (-1, 0, 1)))
    ).alias("band")
    shared_bands = (
        members.select(nearby_bands)
        .groupBy("band")
        .count()
        .filter("count > 1")
        .select("band")
    )
    return adaptive_join(
        members.withColumn("band", xxhash64("block", band)),
        shared_bands,
        "band",
        "left_semi",
    ).drop("band")


def _search_tile(
    left: list[Record], right: list[Record], settings: JoinSettings
) -> Iterable[tuple]:
    members = left if left is right else left + right
    sets = [np.frombuffer(member["shingles"], np.int64) for member in members]
    vectors = build_count_vectors(sets, settings.groups)
    right_offset = len(members) - len(right)
    pairs = CountTree(vectors[right_offset:]).candidates(
        vectors[: len(left)], settings.threshold
    )
    pairs[1] += right_offset
    pairs = pairs[:, pairs[0] < pairs[1]]
    # A pair can share several blocks. Keep it only in the first to avoid double counting.
    pairs = pairs[
        :,
        compute_intersection_sizes(
            [np.array(member["earlier_blocks"], np.int64) for member in members], pairs
        )
        == 0,
    ]
    if not pairs.size:
        return ()
    pairs = pairs[
        :,
        meets_jaccard_threshold(
            settings.threshold,
            compute_intersection_sizes(sets, pairs),
            *vectors.sum(axis=1)[pairs],
        ),
    ]
    ids, row_counts = (
        np.array([member[name] for member in members]) for name in ("twin_id", "rows")
    )
    src, dst = pairs.ravel(), pairs[::-1].ravel()
    match_counts = np.bincount(src, row_counts[dst], len(members)).astype(np.int64)
    roots = _find_component_roots(src, dst, len(members))
    return map(
        tuple,
        np.column_stack([ids, ids[roots], match_counts])[match_counts > 0].tolist(),
    )


def _find_component_roots(
    src: np.ndarray, dst: np.ndarray, node_count: int
) -> np.ndarray:
    roots = np.arange(node_count)
    while np.any(roots[src] != roots[dst]):
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    return roots
