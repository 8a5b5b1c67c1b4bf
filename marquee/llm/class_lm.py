"""Score documents with a class-based bigram model (Brown, Della Pietra, deSouza, Lai and Mercer, 1992).

``P(word | previous) = P(class of word | class of previous) * P(word | class of word)``. Tokens are the
ASCII-lowercased words plus one end token, which also serves as the context for the first word.

Clustering operates on units: each word frequent enough to estimate its class is its own unit, and all other words,
including unseen ones, are bucketed into units by suffix. Tasks identify the clustered words by 64-bit hashes,
regardless of how many there are.

Every bigram is counted, and every word keeps its own count for the emission probabilities. The vocabulary grows with
the corpus, so it stays in a DataFrame. Scoring broadcasts a bounded set of the most frequent words (the head), which
keeps all hot keys out of the shuffle, and joins the remaining words against the full vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    inline,
    lit,
    log10,
    octet_length,
    zeroifnull,
)

from marquee.llm.batches import BLOCK_BYTES, map_blocks, lengths_to_offsets
from marquee.llm.bigram_links import (
    PARCEL_SCHEMA,
    partition_bigrams,
    compute_shards_per_half,
    aggregate_link_shards,
)
from marquee.llm.exchange import count_class_bigrams, exchange_classes
from marquee.llm.frames import top_k_by_count, row_key, sanitise_text
from marquee.llm.words import TokenizedTexts, hash_texts, split_words
from marquee.workspace import materialize, materialize_with_metrics, scratch_scope

# Words never contain whitespace, so they cannot collide with the end token.
END_TOKEN = "\n"

_SUFFIX_CHARS = 3
_MAX_HEAD_WORD_BYTES = 48
_COUNTING_BLOCK_BYTES = 2 * BLOCK_BYTES


@dataclass(frozen=True)
class ModelSettings:
    """Model hyperparameters. Words that occur at least ``least_count`` times are clustered individually.

    ``head_words`` affects only the cost of scoring. The pseudo-counts smooth emissions and transitions.
    """

    classes: int = 48
    least_count: int = 5
    ending_pools: int = 2_048
    passes: int = 6
    word_pseudo_count: float = 0.5
    class_pseudo_counts: float = 200.0
    head_words: int = 1 << 18

    def __post_init__(self) -> None:
        if min(self.least_count, self.classes, self.ending_pools) < 1:
            raise ValueError(
                "the least count must be positive, and there must be a class and a pool"
            )


@dataclass(frozen=True)
class ClassModel:
    """A trained class-based bigram model.

    ``vocabulary`` holds ``(word, count)`` for all ``n_words`` distinct tokens; ``head`` holds the most frequent, in
    order. ``clustered`` holds the hashes of the clustered words by descending frequency. Their unit ids follow those
    of the suffix buckets.
    """

    settings: ModelSettings
    vocabulary: DataFrame
    head: Broadcast
    clustered: Broadcast
    n_tokens: int
    n_words: int
    class_of_unit: np.ndarray
    transitions: np.ndarray
    emission_totals: np.ndarray


def train_class_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> ClassModel:
    """Train a model on the ``text`` column, treating null as empty. With no input rows, every token is unknown."""
    texts = docs.select(sanitise_text().alias("text"))
    partial_counts = map_blocks(
        texts, _count_words, "word string, count bigint", _COUNTING_BLOCK_BYTES
    )
    vocabulary, totals = materialize_with_metrics(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
        "vocabulary",
        n_tokens=zeroifnull(F.sum("count")),
        n_words=count("*"),
    )
    short_words = vocabulary.where(octet_length("word") <= _MAX_HEAD_WORD_BYTES)
    head_table = (
        top_k_by_count(short_words, "word", "count", settings.head_words)
        .toArrow()
        .combine_chunks()
    )
    head = docs.sparkSession.sparkContext.broadcast(head_table)
    clustered = docs.sparkSession.sparkContext.broadcast(
        _collect_clustered_words(vocabulary, settings.least_count)
    )
    n_units = settings.ending_pools + len(clustered.value)
    n_shards = compute_shards_per_half(totals["n_tokens"])

    def count_bigrams(block: pa.RecordBatch) -> list:
        tokens = _tokenize(block["text"])
        unit_ids = _map_words_to_units(tokens.distinct, clustered.value, settings)[
            tokens.indexes
        ]
        # The block ends with an end token, so rolling gives its first word the correct context.
        bigram_keys, counts = np.unique(
            np.roll(unit_ids, 1) * n_units + unit_ids, return_counts=True
        )
        return partition_bigrams(
            *np.divmod(bigram_keys, n_units), counts, settings.classes, n_shards
        )

    with scratch_scope():
        links = aggregate_link_shards(
            map_blocks(texts, count_bigrams, PARCEL_SCHEMA, _COUNTING_BLOCK_BYTES),
            n_shards,
        )
        class_of_unit = exchange_classes(
            links, n_units, settings.classes, settings.passes
        )
        class_bigram_counts = count_class_bigrams(
            links, class_of_unit, settings.classes
        )

    class_totals = class_bigram_counts.sum(axis=1)
    smoothed = (
        class_bigram_counts
        + settings.class_pseudo_counts * (class_totals + 1) / (class_totals + 1).sum()
    )
    words_per_class = _count_words_per_class(
        vocabulary, clustered, class_of_unit, settings
    )
    return ClassModel(
        settings,
        vocabulary,
        head,
        clustered,
        **totals,
        class_of_unit=class_of_unit,
        transitions=smoothed / smoothed.sum(axis=1, keepdims=True),
        # Each class reserves one extra pseudo-count for out-of-vocabulary words.
        emission_totals=class_totals
        + settings.word_pseudo_count * (words_per_class + 1),
    )


def score_documents(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, base_score, score, perplexity)`` for each distinct ``(doc_id, text)``.

    ``score`` is the model's log10 probability of the text, and ``base_score`` is the same under an add-one smoothed
    unigram baseline. A null or empty text is scored as just the end token, and texts are never truncated. Null ids are
    preserved, rows are deduplicated by id and text, and extra columns are ignored.
    """
    partial_scores = materialize(_score_head_words(docs, model), "scores")
    rare_words = (
        partial_scores.select("row_key", inline("rare"))
        .distinct()
        .join(model.vocabulary, "word")
    )
    pseudo_count = model.settings.word_pseudo_count
    # Words outside the head were scored as out-of-vocabulary, so only those in the vocabulary need correcting.
    corrections = rare_words.groupBy("row_key").agg(
        F.sum("uses").alias("more_known"),
        F.sum(col("uses") * log10(col("count") + 1)).alias("more_base"),
        F.sum(col("uses") * log10(col("count") / pseudo_count + 1)).alias("more_score"),
    )
    log_unigram_total = log10(lit(model.n_tokens + model.n_words + 1))
    score = col("score") + zeroifnull("more_score")
    return (
        partial_scores.drop("rare")
        .dropDuplicates(["doc_id", "row_key"])
        .join(corrections, "row_key", "left")
        .select(
            "doc_id",
            "n_tokens",
            (col("n_known") + zeroifnull("more_known")).alias("n_known"),
            (
                col("base")
                + zeroifnull("more_base")
                - col("n_tokens") * log_unigram_total
            ).alias("base_score"),
            score.alias("score"),
            F.pow(10, -score / col("n_tokens")).alias("perplexity"),
        )
    )


def _score_head_words(docs: DataFrame, model: ClassModel) -> DataFrame:
    head = model.head
    clustered = model.clustered
    settings = model.settings
    class_of_unit = model.class_of_unit
    class_scores = np.log10(model.transitions / model.emission_totals)

    def score_block(block: pa.RecordBatch) -> list:
        tokens = _tokenize(block["text"])
        counts = (
            head.value["count"]
            .take(pc.index_in(tokens.distinct, head.value["word"]))
            .fill_null(0)
            .to_numpy()
        )
        classes = class_of_unit[
            _map_words_to_units(tokens.distinct, clustered.value, settings)
        ][tokens.indexes]
        word_scores = np.log10(counts + settings.word_pseudo_count)[tokens.indexes]
        in_head = (counts > 0)[tokens.indexes]
        token_metrics = (
            in_head.astype(np.int64),
            np.log10(counts + 1)[tokens.indexes],
            word_scores + class_scores[np.roll(classes, 1), classes],
        )
        sums = (
            np.add.reduceat(values, tokens.offsets[:-1]) for values in token_metrics
        )
        return [
            block["doc_id"],
            block["row_key"],
            np.diff(tokens.offsets),
            *sums,
            _count_term_frequencies(tokens, ~in_head),
        ]

    texts = docs.select(
        "doc_id", row_key().alias("row_key"), sanitise_text().alias("text")
    )
    base_schema = "doc_id bigint, row_key bigint, n_tokens bigint, n_known bigint, base double, score double"
    return map_blocks(
        texts,
        score_block,
        f"{base_schema}, rare array<struct<word: string, uses: bigint>>",
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    words = split_words(pc.ascii_lower(texts))
    indexes = np.insert(words.indexes, words.offsets[1:], len(words.distinct))
    return TokenizedTexts(
        pa.concat_arrays([words.distinct, pa.array([END_TOKEN])]),
        indexes,
        lengths_to_offsets(np.diff(words.offsets) + 1),
    )


def _count_words(block: pa.RecordBatch) -> list:
    tokens = _tokenize(block["text"])
    counts = np.bincount(tokens.indexes)
    return [tokens.distinct.filter(counts > 0), counts[counts > 0]]


def _collect_clustered_words(vocabulary: DataFrame, min_count: int) -> pd.Index:
    def hash_words(block: pa.RecordBatch) -> list:
        return [hash_texts(block["text"]).view(np.int64), block["count"]]

    frequent_words = vocabulary.where(col("count") >= min_count).select(
        col("word").alias("text"), "count"
    )
    table = map_blocks(
        frequent_words, hash_words, "hash bigint, count bigint"
    ).toArrow()
    return pd.Index(
        table.sort_by([("count", "descending"), ("hash", "ascending")])[
            "hash"
        ].to_numpy()
    ).unique()


def _map_words_to_units(
    words: pa.Array, clustered: pd.Index, settings: ModelSettings
) -> np.ndarray:
    suffixes = pc.utf8_slice_codeunits(words, -_SUFFIX_CHARS).dictionary_encode()
    buckets = (hash_texts(suffixes.dictionary) % settings.ending_pools).astype(
        np.int64
    )[suffixes.indices.to_numpy()]
    ranks = clustered.get_indexer(hash_texts(words).view(np.int64))
    return np.where(ranks >= 0, settings.ending_pools + ranks, buckets)


def _count_words_per_class(
    vocabulary: DataFrame,
    clustered: Broadcast,
    class_of_unit: np.ndarray,
    settings: ModelSettings,
) -> np.ndarray:
    def classify(block: pa.RecordBatch) -> list:
        return [
            class_of_unit[_map_words_to_units(block["text"], clustered.value, settings)]
        ]

    classified = map_blocks(
        vocabulary.select(col("word").alias("text")), classify, "class int"
    )
    counts = dict(classified.groupBy("class").count().collect())
    return np.array([counts.get(class_id, 0) for class_id in range(settings.classes)])


def _count_term_frequencies(tokens: TokenizedTexts, mask: np.ndarray) -> pa.ListArray:
    """Return each text's distinct words and their counts, for the tokens selected by ``mask``."""
    n_words = len(tokens.distinct)
    keys, counts = np.unique(
        tokens.text_numbers()[mask] * n_words + tokens.indexes[mask], return_counts=True
    )
    entries = pa.StructArray.from_arrays(
        [tokens.distinct.take(keys % n_words), counts], names=["word", "uses"]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(
            np.bincount(keys // n_words, minlength=len(tokens.offsets) - 1)
        ),
        entries,
    )
