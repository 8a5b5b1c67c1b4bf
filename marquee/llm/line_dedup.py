"""Corpus-wide deduplication of exact and near-duplicate lines.

Near duplicates are found with a segment-partition similarity join (Li, Deng, Wang and Feng, VLDB 2011). Each line is
split into ``max_edits + 1`` segments, so ``max_edits`` edits must leave at least one intact. A segment's index key
includes the line length and the segment number. Each line probes the index with the few substrings that could match
an intact segment of an equally long or slightly shorter line. Only lines that share a key are fetched and verified.

Templated lines all share the keys of their fixed text, which causes skew. Oversized blocks are reindexed on the parts
that vary, and any that remain oversized are verified in tiles.

Lines are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product, starmap

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    floor,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from marquee.llm.batches import Record, map_groups
from marquee.llm.edit_distance import (
    prefilter_by_edit_distance,
    choose_segment_bounds,
    is_within_edit_distance,
)
from marquee.llm.frames import (
    adaptive_join,
    bind,
    row_key,
    settled,
    make_unique_column_name,
    sanitise_text,
)
from marquee.llm.text_measures import WORD_PATTERN
from marquee.llm.tiles import map_tiles, with_split_counts
from marquee.operators.tiling import hash_bucket
from marquee.workspace import materialize, materialize_with_metrics

# Fixed weight added to each line's length when sizing tiles. Bounds the number of lines, and thus pairs, per tile.
_WEIGHT_PER_LINE = 2_048
_LAST_ID = (1 << 63) - 1


@dataclass(frozen=True)
class LineDedupSettings:
    """Line deduplication settings. To avoid chance matches, lines under ``min_chars`` code points must match exactly."""

    max_edits: int = 2
    min_chars: int = 20
    chars_per_piece: int = 1 << 20

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits < self.min_chars:
            raise ValueError("max_edits must be at least 0 and less than min_chars")


def dedup_lines(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Remove duplicate lines, returning ``(doc_id, text, n_removed)`` for each ``(doc_id, text)`` row.

    Text is split on line feeds. A line is removed if an earlier line, ordered by id and then position, is within
    ``max_edits`` of it. If either is shorter than ``min_chars``, they must match exactly. Short blank lines are kept
    as formatting. Null and empty texts are unchanged, and lines are never truncated for comparison. Null ids sort
    last. Identical lines that tie on id and position are all kept. Other columns are ignored.
    """
    marked, removed_col = _with_removed_lines(docs.select("doc_id", "text"), settings)
    n_removed = zeroifnull(array_size(removed_col)).cast("bigint")
    return marked.select(
        "doc_id", _rebuild_text(removed_col).alias("text"), n_removed.alias("n_removed")
    )


def drop_repeated_lines(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Remove duplicate lines as in :func:`dedup_lines`, preserving all input columns.

    A document is dropped if deduplication removes everything except short blank lines.
    """
    marked, removed_col = _with_removed_lines(docs, settings)
    n_eligible = size(
        F.filter(split("text", "\n"), lambda line: _is_dedup_eligible(line, settings))
    )
    should_keep = isnull(removed_col) | (size(removed_col) < n_eligible)
    return (
        marked.filter(should_keep)
        .withColumn("text", _rebuild_text(removed_col))
        .drop(removed_col)
    )


def _is_dedup_eligible(line: Column, settings: LineDedupSettings) -> Column:
    return (F.length(line) >= settings.min_chars) | line.rlike(WORD_PATTERN)


def _with_removed_lines(
    docs: DataFrame, settings: LineDedupSettings
) -> tuple[DataFrame, str]:
    """Add a column of duplicate line numbers (null if none), and return the DataFrame and that column's name."""
    key_col = make_unique_column_name(docs, "row_key")
    removed_col = make_unique_column_name(docs, "removed")
    removals = settled(
        docs.sparkSession,
        "repeated-lines",
        lambda: _find_repeated_lines(docs, settings),
    ).toDF(key_col, removed_col)
    return (
        adaptive_join(
            docs.withColumn(key_col, row_key()),
            removals,
            key_col,
            "left",
            costly_rows=True,
        ).drop(key_col),
        removed_col,
    )


def _rebuild_text(removed_col: str) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), removed_col)
        return array_join(
            transform(line_numbers, lambda line_no: get(lines, line_no)), "\n"
        )

    return when(isnull(removed_col), col("text")).otherwise(
        bind(split("text", "\n"), join_remaining_lines)
    )


def _find_repeated_lines(docs: DataFrame, settings: LineDedupSettings) -> DataFrame:
    rank = coalesce(col("doc_id").cast("bigint"), lit(_LAST_ID))
    keyed = docs.select(
        row_key().alias("row_key"), rank.alias("rank"), sanitise_text().alias("text")
    )
    lines = keyed.select(
        "row_key", "rank", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.withColumns({"line_id": xxhash64("line"), "length": F.length("line")})
    lines = lines.filter(_is_dedup_eligible(col("line"), settings))
    keys = when(col("length") >= settings.min_chars, _segment_keys(settings.max_edits))
    occurrences = materialize(lines.withColumn("keys", keys).drop("line"), "lines")

    position = struct("rank", "line_no")
    line_stats = occurrences.groupBy("line_id").agg(
        F.min(position).alias("spared"), count("*").alias("copies")
    )
    # Near duplicates of an earlier line get a sentinel position, so even their first occurrence is removed.
    sentinel = struct(lit(None).cast("bigint").alias("rank"), lit(-1).alias("line_no"))
    near_duplicates = _find_near_duplicate_lines(
        lines, occurrences, settings
    ).withColumn("spared", sentinel)
    keep_positions = (
        line_stats.filter("copies > 1")
        .drop("copies")
        .union(near_duplicates)
        .groupBy("line_id")
        .agg(F.min("spared"))
    )
    duplicates = adaptive_join(
        occurrences.drop("keys"), keep_positions.toDF("line_id", "spared"), "line_id"
    )
    return (
        duplicates.filter(position != col("spared"))
        .groupBy("row_key")
        .agg(collect_set("line_no").alias("removed"))
    )


def _build_probes(max_edits: int) -> list[tuple[int, int, int]]:
    """Return the ``(length_diff, segment, shift)`` probes, starting with the line's own segments.

    Shifts are bounded because some intact segment has no more edits than segments before it, and likewise after it.
    """
    probes = (
        (length_diff, segment, shift)
        for length_diff, segment in product(range(max_edits + 1), repeat=2)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    )
    return sorted(probes, key=lambda probe: (probe[0], abs(probe[2])))


def _segment_key(
    index: Column, bounds: Sequence[Column], segment: int, shift: int
) -> Column:
    start, end = bounds[segment], bounds[segment + 1]
    return xxhash64(
        index, lit(segment), substring("line", start + shift + 1, end - start)
    )


def _segment_keys(max_edits: int) -> Column:
    """Return one blocking key per probe, indexing lines by their length and evenly sized segments."""

    def build_key(length_diff: int, segment: int, shift: int) -> Column:
        length = col("length").cast("bigint") - length_diff
        n_segments = max_edits + 1
        bounds = [
            floor(length * i / n_segments).cast("int") for i in range(n_segments + 1)
        ]
        return _segment_key(length, bounds, segment, shift)

    return array(*starmap(build_key, _build_probes(max_edits)))


def _find_near_duplicate_lines(
    lines: DataFrame, occurrences: DataFrame, settings: LineDedupSettings
) -> DataFrame:
    """Return the ``line_id`` of each distinct line that has a near duplicate with an earlier first occurrence."""
    entries = occurrences.select("*", posexplode("keys").alias("key_no", "block")).drop(
        "keys"
    )
    is_indexed = F.min("key_no") <= settings.max_edits
    has_candidate_pair = is_indexed & (F.min("line_id") != F.max("line_id"))
    candidate_keys = (
        entries.groupBy("block")
        .agg(has_candidate_pair.alias("meets"))
        .filter("meets")
        .select("block")
    )
    candidates = materialize(
        adaptive_join(entries, candidate_keys, "block", "left_semi")
        .groupBy("block", "line_id", "length")
        .agg(
            is_indexed.alias("indexed"),
            F.min(array("rank", "line_no", "line_id")).alias("place"),
        ),
        "candidates",
    )
    candidate_ids = candidates.select("line_id").distinct()
    texts = adaptive_join(
        lines.select("line_id", "line"), candidate_ids, "line_id", costly_rows=True
    ).dropDuplicates(["line_id"])

    def add_split_counts(df: DataFrame) -> DataFrame:
        return with_split_counts(
            df, col("length") + _WEIGHT_PER_LINE, settings.chars_per_piece
        )

    members, metrics = materialize_with_metrics(
        add_split_counts(candidates).join(texts, "line_id"),
        "blocks",
        pieces=F.max("pieces"),
    )
    if (metrics["pieces"] or 0) > 1:
        reindexed = materialize(
            _reindex_oversized_blocks(members.filter("pieces > 1"), settings.max_edits),
            "crowds",
        )
        members = members.filter("pieces = 1").unionByName(add_split_counts(reindexed))
    return map_tiles(
        members, "line_id", partial(_verify_tile, settings.max_edits), "line_id bigint"
    )


def _reindex_oversized_blocks(oversized: DataFrame, max_edits: int) -> DataFrame:
    """Reindex each oversized block so that the positions where its lines differ are spread across segments.

    Any segment bounds find all matching pairs, so they can be chosen from a sample. A block with no indexed line in
    the sample is left unchanged.
    """

    def choose_bounds(sample: Iterator[Record]) -> Iterator[tuple]:
        members = list(sample)
        yield members[0]["block"], choose_segment_bounds(
            [member["line"] for member in members], max_edits + 1
        )

    def build_entry(length_diff: int, segment: int, shift: int) -> Column:
        key = _segment_key(col("block"), bounds, segment, shift).alias("block")
        is_indexed = (col("indexed") & lit(shift == 0)).alias("indexed")
        return when(col("length") - bounds[-1] == length_diff, struct(key, is_indexed))

    sample = oversized.filter(
        col("indexed") & (hash_bucket(col("pieces"), "line_id") == 0)
    )
    block_bounds = map_groups(
        sample, ["block"], ["line_id"], choose_bounds, "block bigint, cuts array<int>"
    )
    bounds = [col("cuts")[i] for i in range(max_edits + 2)]
    unchanged = when(isnull("cuts"), struct("block", "indexed"))
    entries = array_distinct(
        array_compact(array(unchanged, *starmap(build_entry, _build_probes(max_edits))))
    )
    return adaptive_join(oversized, block_bounds, "block", "left").select(
        "line_id", "length", "place", "line", inline(entries)
    )


def _verify_tile(
    max_edits: int, left: list[Record], right: list[Record]
) -> Iterator[tuple]:
    candidate_mask = prefilter_by_edit_distance(
        [row["line"] for row in left], [row["line"] for row in right], max_edits
    )
    candidate_mask &= np.logical_or.outer(
        [row["indexed"] for row in left], [row["indexed"] for row in right]
    )
    yield from _match_earlier_lines(left, right, candidate_mask, max_edits)
    if left is not right:
        yield from _match_earlier_lines(right, left, candidate_mask.T, max_edits)


def _match_earlier_lines(
    lines: list[Record], others: list[Record], candidate_mask: np.ndarray, most: int
) -> Iterator[tuple]:
    for row, row_mask in zip(lines, candidate_mask):
        earlier = (
            others[i]
            for i in np.flatnonzero(row_mask)
            if others[i]["place"] < row["place"]
        )
        if any(
            is_within_edit_distance(row["line"], other["line"], most)
            for other in earlier
        ):
            yield (row["line_id"],)
