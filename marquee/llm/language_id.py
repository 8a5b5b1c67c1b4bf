"""Language identification by Bayesian fusion of text and page metadata.

``P(language | all) ~ P(text | language) * P(declared | language) * P(language | host)``. Apart from the text
profiles, everything is estimated from the input: each row contributes its text-only probabilities as a soft vote.

* The prior is hierarchical: corpus, top-level domain (suffix), domain, then host. Each level's votes are
  smoothed towards the parent level, excluding the current row's vote (leave-one-out).
* Declared languages are weighted by their observed reliability. If every page declares English, it is uninformative.

Texts are read once and never shuffled. Votes are aggregated map-side, so a skewed host yields one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    call_function,
    coalesce,
    col,
    get,
    greatest,
    lit,
    lower,
    regexp_extract,
    struct,
    transform,
    zeroifnull,
)

from marquee.functions.numeric import number_array
from marquee.llm.batches import map_blocks
from marquee.llm.frames import adaptive_join, bind, sanitise_text
from marquee.llm.html_blocks import parse_page
from marquee.llm.html_features import build_block_contexts
from marquee.llm.language_profiles import (
    LanguageProfiles,
    parse_language_code,
    compute_log_likelihoods,
)
from marquee.workspace import materialize

# Country-code top-level domains with a single dominant language.
LANGUAGE_TO_SUFFIXES = {
    "de": ("de", "at"),
    "en": ("uk", "us", "au", "nz", "ie"),
    "es": ("es", "mx", "ar", "cl", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("pt", "br"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*?)\.?(?:[/?#:\s]|$)"
_SUFFIX = r"\.([a-z][a-z0-9-]*)$"
_DOMAIN = (
    r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][a-z0-9-]*))$"
)
_PRIOR_LEVELS = ("suffix", "domain", "host")


@dataclass(frozen=True)
class FusionSettings:
    """The pseudo-count of each level's prior, and the initial confidence in suffixes and declared languages."""

    prior_votes: float = 5.0
    suffix_trust: float = 0.7
    declaration_trust: float = 0.8


def extract_language_signals(pages: DataFrame) -> DataFrame:
    """Return ``(page_id, host, declared, text)`` for each ``(page_id, url, html)`` row, omitting marked boilerplate."""

    def parse_signals(html: str) -> tuple[str | None, str]:
        page = parse_page(html)
        content = [
            block
            for block, context in zip(page.blocks, build_block_contexts(page))
            if not context.furniture
        ]
        return page.language, " ".join(block.text for block in content or page.blocks)

    def extract_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["page_id"],
            batch["host"],
            *zip(*map(parse_signals, batch["text"].to_pylist())),
        ]

    html_df = pages.select(
        "page_id",
        regexp_extract("url", _HOST, 1).alias("host"),
        sanitise_text("html").alias("text"),
    )
    return map_blocks(
        html_df,
        extract_batch,
        "page_id bigint, host string, declared string, text string",
    )


def identify_languages(
    df: DataFrame,
    keys: Sequence[str],
    profiles: LanguageProfiles,
    settings: FusionSettings = FusionSettings(),
) -> DataFrame:
    """Return ``(*keys, language, confidence, text_language)`` for each ``(*keys, host, declared, text)`` row.

    ``text_language`` is the text-only prediction. A null or empty text, host or declaration is skipped and the other
    signals are used; with no profiles the results are null. Long texts are not truncated. Ties are broken by language
    code in ascending order. Null keys pass through, duplicate rows each count, and extra columns are ignored.
    """
    if not profiles.languages:
        output_types = {
            "language": "string",
            "confidence": "double",
            "text_language": "string",
        }
        return df.select(
            *keys,
            *(
                lit(None).cast(dtype).alias(name)
                for name, dtype in output_types.items()
            ),
        )
    languages = profiles.languages
    scored = materialize(_score_texts(df, keys, profiles), "evidence")
    summed_votes = array(*(F.sum(col("vote")[idx]) for idx in range(len(languages))))
    votes_by_declared = dict(scored.groupBy("declared").agg(summed_votes).collect())

    fused = scored.withColumn(
        "prior",
        _compute_corpus_prior(list(votes_by_declared.values()), languages, settings),
    )
    for level in _PRIOR_LEVELS:
        votes = (
            scored.filter(col(level) != "")
            .groupBy(level)
            .agg(summed_votes.alias("votes"))
        )
        fused = (
            adaptive_join(fused, votes, level, "left")
            .withColumn("prior", _refine_prior(settings))
            .drop("votes")
        )

    declaration_probs = number_array(
        _estimate_declaration_probabilities(votes_by_declared, len(languages), settings)
        .ravel()
        .tolist(),
        "double",
    )

    def compute_posterior(prior: Column, idx: Column) -> Column:
        declaration_prob = coalesce(
            declaration_probs[col("declared") * len(languages) + idx], lit(1.0)
        )
        return prior * declaration_prob * coalesce(col("vote")[idx], lit(1.0))

    def predict_language(probability_col: str) -> Column:
        position = call_function(
            "array_position", col(probability_col), array_max(probability_col)
        )
        return get(lit(languages), position.cast("int") - 1)

    return fused.withColumn(
        "posterior", _normalise_weights(transform("prior", compute_posterior))
    ).select(
        "key.*",
        predict_language("posterior").alias("language"),
        array_max("posterior").alias("confidence"),
        predict_language("vote").alias("text_language"),
    )


def _score_texts(
    df: DataFrame, keys: Sequence[str], profiles: LanguageProfiles
) -> DataFrame:
    """Score each text. ``vote`` holds the likelihoods normalised to sum to 1, or null if the text has no words.

    ``declared`` is the 1-based index of the declared language, or 0 if that language has no profile.
    """
    broadcast_log_probs = df.sparkSession.sparkContext.broadcast(
        profiles.log_probabilities
    )

    def score_batch(batch: pa.RecordBatch) -> list:
        log_likelihoods = compute_log_likelihoods(
            batch["text"], broadcast_log_probs.value
        )
        odds = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
        votes = pa.array(
            (odds / odds.sum(axis=1, keepdims=True)).tolist(),
            mask=~log_likelihoods.any(axis=1),
            type=vote_type,
        )
        return [batch["key"], batch["host"], batch["declared"], votes]

    vote_type = pa.list_(pa.float64())
    declared = call_function(
        "array_position", lit(profiles.languages), parse_language_code("declared")
    ).cast("int")
    input_df = df.select(
        struct(*keys), lower(sanitise_text("host")), declared, sanitise_text()
    )
    schema = (
        f"key {input_df.dtypes[0][1]}, host string, declared int, vote array<double>"
    )
    scored = map_blocks(
        input_df.toDF("key", "host", "declared", "text"), score_batch, schema
    )
    return scored.withColumns(
        {
            "suffix": regexp_extract("host", _SUFFIX, 1),
            "domain": regexp_extract("host", _DOMAIN, 1),
        }
    )


def _compute_corpus_prior(
    vote_sums: list[list[float | None]], languages: list[str], settings: FusionSettings
) -> Column:
    """The languages' shares in the whole corpus, leaning towards the language of a country suffix."""
    votes = np.nansum(np.array([[1.0] * len(languages), *vote_sums], float), axis=0)
    suffix_weight = settings.suffix_trust / (1 - settings.suffix_trust)
    suffix_matches = (
        col("suffix").isin(*LANGUAGE_TO_SUFFIXES.get(language, ())).cast("double")
        for language in languages
    )
    return _normalise_weights(
        array(
            *(
                prob + suffix_weight * is_match
                for prob, is_match in zip(
                    (votes / votes.sum()).tolist(), suffix_matches
                )
            )
        )
    )


def _refine_prior(settings: FusionSettings) -> Column:
    def smooth_votes(prior: Column, idx: Column) -> Column:
        leave_one_out_votes = zeroifnull(col("votes")[idx]) - zeroifnull(
            col("vote")[idx]
        )
        return greatest(leave_one_out_votes, lit(0.0)) + settings.prior_votes * prior

    return _normalise_weights(transform("prior", smooth_votes))


def _estimate_declaration_probabilities(
    votes_by_declared: dict, language_count: int, settings: FusionSettings
) -> np.ndarray:
    """Estimate ``P(declared | language)`` as a matrix with one row per value of ``declared``."""
    is_correct = np.eye(language_count + 1, language_count, k=-1)
    prior = settings.declaration_trust * is_correct + (
        1 - settings.declaration_trust
    ) / (language_count + 1)
    votes = np.array(
        [
            votes_by_declared.get(idx, [0.0] * language_count)
            for idx in range(language_count + 1)
        ],
        float,
    )
    counts = np.nan_to_num(votes) + settings.prior_votes * prior
    return counts / counts.sum(axis=0)


def _normalise_weights(weights: Column) -> Column:
    def normalise(values: Column) -> Column:
        return aggregate(
            values,
            lit(0.0),
            lambda acc, x: acc + x,
            lambda total: transform(values, lambda x: x / total),
        )

    return bind(weights, normalise)
