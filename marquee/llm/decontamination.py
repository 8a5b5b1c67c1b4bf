"""Find short benchmark items inside long documents using size-partitioned MinHash containment search.

An item has almost no Jaccard similarity with a long document that contains it. Items are therefore partitioned by
size, in powers of two (Zhu, Nargesian, Pu and Miller, VLDB 2016), and each partition is queried with document
windows as long as its largest item. If a document contains a fraction ``c`` of an item's shingles, at any
positions, then for each hash function some window matches the item's MinHash value with probability at least
``c / 3``. The default settings thus miss about one match in a million at the threshold. Every candidate is verified
by computing its exact containment in the whole document.

An item shorter than a shingle is treated as a phrase and matched exactly against document n-grams of the same
length. In scripts written without spaces, each character counts as a word.

Items are split into shards of bounded size, each requiring one pass over the documents. No text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    concat_ws,
    element_at,
    explode,
    isnotnull,
    size,
    sort_array,
    split,
    struct,
    zeroifnull,
)

from marquee.llm.batches import map_blocks
from marquee.llm.frames import adaptive_join, row_key, sanitise_text, drop_rows_by_key
from marquee.llm.words import (
    SHINGLE_WORDS,
    TokenizedTexts,
    normalize_words,
    shingle_hashes,
    split_words,
)
from marquee.operators.sizing import chunk_count
from marquee.operators.tiling import hash_bucket
from marquee.workspace import materialize_with_metrics

# Window size -> (sorted MinHash values, corresponding item indices), with one row per hash function.
MinHashIndex = dict[int, tuple[np.ndarray, np.ndarray]]
# Word count -> (sorted phrase hashes, corresponding item indices).
PhraseIndex = dict[int, tuple[np.ndarray, np.ndarray]]

_MIN_WINDOW_SIZE = 4
_UNSPACED_SCRIPTS = (
    "Han Hiragana Katakana Bopomofo Yi Thai Lao Khmer Myanmar Tibetan "
    "Tai_Le New_Tai_Lue Tai_Tham Tai_Viet Javanese Balinese Buginese"
)
_UNSPACED_CHARACTER = (
    "[" + "".join(rf"\p{{{script}}}" for script in _UNSPACED_SCRIPTS.split()) + r"]\pM*"
)


@dataclass(frozen=True)
class SearchSettings:
    """Containment search settings.

    A document is contaminated if it contains at least a ``threshold`` fraction of an item's ``width``-word shingles.
    """

    threshold: float = 0.75
    width: int = SHINGLE_WORDS
    hashes: int = 48
    seed: int = 0
    shard_bytes: int = 64 << 20

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.width, self.hashes, self.shard_bytes) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1] and the other settings must be positive"
            )


def find_contamination(
    docs: DataFrame, items: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return ``(doc_id, contaminated, containment, item_ids)`` for every document.

    ``docs`` has columns ``(doc_id, text)`` and ``items`` has ``(item_id, text)``. Extra columns are ignored.

    ``containment`` is that of the best matching item, or 0. Matching ignores case and non-alphanumeric characters.
    Null texts and texts with no words match nothing, and an item shorter than a shingle matches wherever its words
    appear consecutively. Texts are never truncated. Duplicate documents are each reported; duplicate items are
    listed once. An item with a null id still flags the document but is omitted from ``item_ids``.
    """
    best = F.max("containment")
    item_ids = sort_array(collect_set("item_id"))
    matches = (
        _find_matches(docs, items, settings)
        .groupBy("row_key")
        .agg(best.alias("best"), item_ids.alias("item_ids"))
    )
    doc_keys = docs.select("doc_id", row_key().alias("row_key"))
    return adaptive_join(doc_keys, matches, "row_key", "left", costly_rows=True).select(
        "doc_id",
        isnotnull("best").alias("contaminated"),
        zeroifnull("best").alias("containment"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would flag, preserving all columns."""
    return drop_rows_by_key(
        docs, _find_matches(docs, items, settings).select("row_key")
    )


def expand_with_item_fragments(items: DataFrame, min_words: int = 13) -> DataFrame:
    """Return the items plus, under the same ids, the fragments that can remain in a document after line deduplication.

    A fragment is one line of an item, or its first and last lines together, which survive deduplication when they
    share a line with the surrounding text. Fragments with fewer than ``min_words`` words are dropped, because they
    occur in unrelated texts by chance.
    """

    def drop_short_fragments(block: pa.RecordBatch) -> list:
        return block.filter(
            np.diff(_tokenize_normalised(block["text"]).offsets) >= min_words
        ).columns

    full_items = items.select(
        col("item_id").cast("bigint"), sanitise_text().alias("text")
    )
    lines = split("text", "\n")
    outer_lines = concat_ws("\n", element_at(lines, 1), element_at(lines, -1))
    fragments = full_items.filter(size(lines) > 1).select(
        "item_id", explode(array_append(lines, outer_lines)).alias("text")
    )
    return full_items.union(
        map_blocks(fragments, drop_short_fragments, "item_id bigint, text string")
    )


def _find_matches(
    docs: DataFrame, items: DataFrame, settings: SearchSettings
) -> DataFrame:
    size_bytes = zeroifnull(
        F.sum(8 * (size("shingles").cast("bigint") + settings.hashes))
    )
    sketches, metrics = materialize_with_metrics(
        _sketch_items(items, settings), "items", size=size_bytes
    )
    n_shards = chunk_count(metrics["size"], settings.shard_bytes)
    shards = (
        sketches.filter(hash_bucket(n_shards, struct("item_id", "minima")) == i)
        for i in range(n_shards)
    )
    texts = docs.select(row_key().alias("row_key"), sanitise_text().alias("text"))
    return reduce(
        DataFrame.union,
        (_search_shard(texts, shard.toArrow(), settings) for shard in shards),
    )


def _tokenize_normalised(texts: pa.Array) -> TokenizedTexts:
    words = split_words(pc.replace_substring_regex(texts, _UNSPACED_CHARACTER, r" \0 "))
    return words.respelled(normalize_words(words.distinct))


def _hash_shingles(
    shingles: np.ndarray, settings: SearchSettings
) -> Iterator[np.ndarray]:
    """Yield the shingles' hash values for each MinHash function."""
    truncated = shingles.astype(np.uint32)
    for factor, offset in np.random.default_rng(settings.seed).integers(
        0, 1 << 32, (settings.hashes, 2), np.uint32
    ):
        yield truncated * (factor | 1) + offset


def _sketch_items(items: DataFrame, settings: SearchSettings) -> DataFrame:
    def sketch_block(block: pa.RecordBatch) -> list:
        words = _tokenize_normalised(block["text"])
        shingles, offsets = shingle_hashes(words, settings.width)
        widths = np.minimum(np.diff(words.offsets), settings.width)
        for width in np.setdiff1d(widths, [0, settings.width]):
            ngrams, ngram_offsets = shingle_hashes(words, width)
            shingles[offsets[:-1][widths == width]] = ngrams[
                ngram_offsets[:-1][widths == width]
            ]
        bounds = np.unique(offsets)
        minhashes = np.array(
            [
                np.minimum.reduceat(hashes, bounds[:-1])
                for hashes in _hash_shingles(shingles, settings)
            ]
        )
        shingle_sets = [
            np.unique(shingles[start:end]) for start, end in pairwise(bounds)
        ]
        return [
            block["item_id"].filter(widths > 0),
            widths[widths > 0],
            shingle_sets,
            minhashes.T.tolist(),
        ]

    texts = items.select(
        col("item_id").cast("bigint"), sanitise_text().alias("text")
    ).distinct()
    return map_blocks(
        texts,
        sketch_block,
        "item_id bigint, width bigint, shingles array<bigint>, minima array<bigint>",
    )


def _build_index(
    shingle_sets: np.ndarray, minhashes: np.ndarray, mask: np.ndarray
) -> MinHashIndex:
    window_sizes = np.array(
        [
            max(1 << (len(shingles) - 1).bit_length(), _MIN_WINDOW_SIZE)
            for shingles in shingle_sets
        ]
    )
    index = {}
    for window_size in np.unique(window_sizes[mask]):
        item_indices = np.flatnonzero(mask & (window_sizes == window_size))
        signatures = np.column_stack(minhashes[item_indices]).astype(np.uint32)
        index[int(window_size)] = np.sort(signatures), item_indices[
            np.argsort(signatures)
        ].astype(np.int32)
    return index


def _build_phrase_index(
    shingle_sets: np.ndarray, widths: np.ndarray, mask: np.ndarray
) -> PhraseIndex:
    index = {}
    for width in np.unique(widths[mask]):
        item_indices = np.flatnonzero(widths == width)
        hashes = np.concatenate(shingle_sets[item_indices])
        index[int(width)] = np.sort(hashes), item_indices[np.argsort(hashes)]
    return index


def _search_shard(
    texts: DataFrame, shard: pa.Table, settings: SearchSettings
) -> DataFrame:
    item_sets = shard["shingles"].to_numpy()
    widths = shard["width"].to_numpy()
    shard_data = (
        shard["item_id"].to_pylist(),
        shard["shingles"],
        _build_index(item_sets, shard["minima"].to_numpy(), widths == settings.width),
        _build_phrase_index(item_sets, widths, widths < settings.width),
    )
    shard_broadcast = texts.sparkSession.sparkContext.broadcast(shard_data)

    def search_block(block: pa.RecordBatch) -> list:
        item_ids, shingle_sets, minhash_index, phrase_index = shard_broadcast.value
        words = _tokenize_normalised(block["text"])
        shingles, offsets = shingle_hashes(words, settings.width)
        matches = [
            (block["row_key"][doc].as_py(), item_ids[item], 1.0)
            for doc, item in _find_phrase_matches(words, phrase_index)
        ]
        for doc, pairs in groupby(
            sorted(_find_candidate_pairs(shingles, offsets, minhash_index, settings)),
            itemgetter(0),
        ):
            doc_shingles = set(shingles[offsets[doc] : offsets[doc + 1]].tolist())
            for _, item in pairs:
                item_shingles = shingle_sets[item].values.to_numpy().tolist()
                if (
                    containment := len(doc_shingles.intersection(item_shingles))
                    / len(item_shingles)
                ) >= settings.threshold:
                    matches.append(
                        (block["row_key"][doc].as_py(), item_ids[item], containment)
                    )
        return [[match[column] for match in matches] for column in range(3)]

    return map_blocks(
        texts, search_block, "row_key bigint, item_id bigint, containment double"
    )


def _find_phrase_matches(words: TokenizedTexts, index: PhraseIndex) -> Iterator[tuple]:
    """Yield each distinct ``(document, item)`` pair where the document contains the item as an exact phrase."""
    for width, (hashes, items) in index.items():
        ngrams, offsets = shingle_hashes(words, width)
        positions = np.searchsorted(hashes, ngrams)
        hits = np.flatnonzero(hashes.take(positions, mode="clip") == ngrams)
        for doc, start in set(
            zip(
                (offsets.searchsorted(hits, "right") - 1).tolist(),
                positions[hits].tolist(),
            )
        ):
            yield from (
                (doc, item)
                for item in items[
                    start : hashes.searchsorted(hashes[start], "right")
                ].tolist()
            )


def _find_candidate_pairs(
    shingles: np.ndarray,
    offsets: np.ndarray,
    index: MinHashIndex,
    settings: SearchSettings,
) -> set[tuple]:
    """Return the ``(document, item)`` pairs where a window matches an item's MinHash. Windows may span documents."""
    pairs = set()
    for hash_idx, hashes in enumerate(_hash_shingles(shingles, settings)):
        minima, current_size = hashes, 1
        for window_size, (item_minhashes, items) in index.items():
            while current_size < window_size:
                minima = _compute_neighbour_minima(minima)
                current_size = 2 * current_size
            item_hashes = item_minhashes[hash_idx]
            index_positions = np.searchsorted(item_hashes, minima)
            for hit in np.flatnonzero(
                item_hashes.take(index_positions, mode="clip") == minima
            ):
                shingle_position = (
                    hit * window_size
                    + hashes[hit * window_size : (hit + 1) * window_size].argmin()
                )
                doc = int(offsets.searchsorted(shingle_position, "right")) - 1
                matched_items = items[
                    hash_idx,
                    index_positions[hit] : item_hashes.searchsorted(
                        minima[hit], "right"
                    ),
                ]
                pairs.update((doc, item) for item in matched_items.tolist())
    return pairs


def _compute_neighbour_minima(values: np.ndarray) -> np.ndarray:
    minima = values[::2].copy()
    right_values = values[1::2]
    np.minimum(
        minima[: len(right_values)], right_values, out=minima[: len(right_values)]
    )
    return minima
