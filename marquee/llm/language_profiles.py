"""Per-language text likelihoods from a naive Bayes model over the hashed byte trigrams of each word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lower, nullif, regexp_extract

from marquee.llm.batches import map_blocks, lengths_to_offsets
from marquee.llm.frames import sanitise_text
from marquee.llm.words import TokenizedTexts, normalize_words, split_words

MAX_LANGUAGES = 256

_BUCKET_BITS = 16
_NUM_BUCKETS = 1 << _BUCKET_BITS
# Each profile is interpolated with the mean profile at this weight, so a loanword cannot rule out a language.
_SMOOTHING_WEIGHT = 0.02


class LanguageProfiles(NamedTuple):
    """One row of trigram log probabilities per language, in the order of the sorted ``languages``."""

    languages: list[str]
    log_probabilities: np.ndarray


def parse_language_code(tag: Column | str) -> Column:
    """Return the lowercase primary subtag of a language tag, such as ``pt`` for ``PT-br``, or null if it has none."""
    return nullif(
        lower(regexp_extract(tag, r"^\s*([A-Za-z]{2,8})(?![A-Za-z])", 1)), lit("")
    )


def train_profiles(docs: DataFrame) -> LanguageProfiles:
    """Train trigram profiles on all ``(text, lang)`` rows, ignoring those with no words or no language code."""

    def count_trigrams(batch: pa.RecordBatch) -> list:
        words = _tokenize_normalised(batch["text"])
        languages = batch["lang"].dictionary_encode()
        buckets, offsets = _hash_trigrams(words.distinct)
        word_languages = languages.indices.to_numpy()[words.text_numbers()]
        counts = np.zeros((len(languages.dictionary), _NUM_BUCKETS), np.int64)
        for language_idx, row in enumerate(counts):
            word_counts = np.bincount(
                words.indexes[word_languages == language_idx],
                minlength=len(words.distinct),
            )
            row[:] = np.bincount(
                buckets, np.repeat(word_counts, np.diff(offsets)), _NUM_BUCKETS
            )
        language_indices, bucket_indices = counts.nonzero()
        return [
            languages.dictionary.take(language_indices),
            bucket_indices,
            counts[language_indices, bucket_indices],
        ]

    labelled = docs.select(
        parse_language_code("lang").alias("lang"), sanitise_text().alias("text")
    ).filter("lang is not null")
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    partial_counts = map_blocks(
        labelled, count_trigrams, "lang string, bucket int, count bigint"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = sorted(totals["lang"].unique().to_pylist())
    frequencies = np.zeros((len(languages), _NUM_BUCKETS))
    language_indices = pc.index_in(
        totals["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    frequencies[language_indices, totals["bucket"].to_numpy()] = totals[
        "count"
    ].to_numpy()
    frequencies /= frequencies.sum(axis=1, keepdims=True)
    background_probs = (frequencies.sum(axis=0) + 1 / _NUM_BUCKETS) / (
        len(languages) + 1
    )
    smoothed = (
        1 - _SMOOTHING_WEIGHT
    ) * frequencies + _SMOOTHING_WEIGHT * background_probs
    return LanguageProfiles(languages, np.log(smoothed).astype(np.float32))


def compute_log_likelihoods(
    texts: pa.Array, log_probabilities: np.ndarray
) -> np.ndarray:
    """Return log likelihoods with one row per text and one column per language. Texts without words get all zeros."""
    words = _tokenize_normalised(texts)
    buckets, offsets = _hash_trigrams(words.distinct)
    word_indices = np.repeat(np.arange(len(words.distinct)), np.diff(offsets))
    text_indices = words.text_numbers()
    word_scores = (
        np.bincount(word_indices, row[buckets], len(words.distinct))
        for row in log_probabilities
    )
    sums = np.column_stack(
        [
            np.bincount(text_indices, scores[words.indexes], len(texts))
            for scores in word_scores
        ]
    )
    # Each byte appears in three trigrams, so divide to count its evidence only once.
    return sums / 3


def _tokenize_normalised(texts: pa.Array) -> TokenizedTexts:
    words = split_words(texts)
    return words.respelled(normalize_words(words.distinct))


def _hash_trigrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each byte, and per-word offsets. Words are space-padded."""
    padded = b" ".join(
        [b"", *words.cast(pa.binary()).to_numpy(zero_copy_only=False), b" "]
    )
    data = np.frombuffer(padded, np.uint8).astype(np.uint32)
    trigrams = (data[:-2] << 16 | data[1:-1] << 8 | data[2:])[data[1:-1] != ord(" ")]
    return trigrams * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS, lengths_to_offsets(
        pc.binary_length(words).to_numpy()
    )
