"""Toxicity scoring with a weighted lexicon, using Aho-Corasick matching on normalised text.

A text's density is its total match weight per word, excluding matches inside an exception phrase. A logistic
function maps the density to a score. The lexicon may be written by hand or learned from labelled documents; its
size is bounded, so scoring takes a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    desc,
    exp,
    lit,
    posexplode,
    sqrt,
    try_divide,
    zeroifnull,
)

from marquee.llm.batches import map_blocks, find_run_starts
from marquee.llm.folding import fold, strip_accents
from marquee.llm.frames import adaptive_join, sanitise_text
from marquee.llm.words import split_words

# Automaton payload for a pattern: (weight, pattern length, term). Exception phrases have weight 0.
LexiconEntry = tuple[float, int, str]

# Harmless phrases that contain a word which is otherwise an insult.
EXCEPTION_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb luck",
    "dumb terminal",
    "garbage collection",
    "garbage collector",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash can",
)

MAX_TERMS = 50_000
_MAX_TERM_LENGTH = 40
_STEM_LENGTHS = (3, 4, 5, 6, 7)
_TERMS_CREDITED_PER_TEXT = 3
_MIN_WEIGHT = 0.2

# Smoothing term added to every word count, so that a single match does not dominate a very short text.
_PRIOR_WORDS = 50


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms: words, phrases, or stems ending in ``*``. Unaccented terms also match accented forms.

    The score is the logistic function of ``intercept + slope * sqrt(density)``.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTION_PHRASES
    intercept: float = -4.0
    slope: float = 60.0

    def __post_init__(self) -> None:
        if any(
            not weight > 0 or fold(term).isspace()
            for term, weight in self.weights.items()
        ):
            raise ValueError("every term needs a word and a positive weight")


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ``(doc_id, n_matches, score)`` for each ``(doc_id, text)`` row, with a score between 0 and 1.

    Null and empty texts have no matches and get the minimum score. Texts are never truncated. When several terms
    start at the same word, only the highest-weighted one counts, with ties going to the longest. Null ids and
    duplicate rows pass through, and other columns are ignored.
    """
    matched = _match_lexicon(
        docs.select(col("doc_id").alias("key"), sanitise_text().alias("text")), lexicon
    )
    score = 1 / (1 + exp(-lexicon.intercept - lexicon.slope * sqrt("density")))
    return matched.select(col("key").alias("doc_id"), "n_matches", score.alias("score"))


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = EXCEPTION_PHRASES,
    max_terms: int = MAX_TERMS,
) -> Lexicon:
    """Learn and calibrate a lexicon of up to ``max_terms`` terms from all documents with a ``(doc_id, toxic)`` label.

    A term's weight is a lower bound on the toxic rate of the documents containing it, rescaled so that the base rate
    maps to 0. It is then re-estimated using only the words where no higher-weighted term matches, so that a stem
    cannot inherit its weight from a single insult. A term is retained only if it is among the top terms of at least
    one toxic document, which filters out harmless words that co-occur with insults.

    Null labels are ignored, and a document with conflicting labels counts as toxic. The lexicon is empty unless both
    classes are present.
    """
    doc_labels = (
        labels.filter("toxic is not null")
        .groupBy("doc_id")
        .agg(F.max(col("toxic") != 0).alias("toxic"))
    )
    labelled = adaptive_join(
        docs.select("doc_id", "text"), doc_labels, "doc_id", costly_rows=True
    )
    texts = labelled.select(col("toxic").cast("bigint"), sanitise_text().alias("text"))
    base_rate = texts.agg(zeroifnull(avg("toxic"))).first()[0]

    term_counts = map_blocks(
        texts, _count_terms, "term string, toxic bigint, holders bigint"
    ).filter("holders > 0")
    totals = term_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("holders").alias("holders")
    )
    candidates = Lexicon(_select_top_terms(totals, base_rate, max_terms), exceptions)

    matched = _match_lexicon(texts, candidates).select(
        "toxic", posexplode("terms").alias("place", "term")
    )
    is_credited = bool_or(
        (col("toxic") == 1) & (col("place") < _TERMS_CREDITED_PER_TEXT)
    ).alias("is_credited")
    totals = matched.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), count("*").alias("holders"), is_credited
    )
    lexicon = Lexicon(
        _select_top_terms(totals.filter("is_credited"), base_rate, max_terms),
        exceptions,
    )

    histogram = (
        _match_lexicon(texts, lexicon)
        .groupBy(F.round(sqrt("density"), 3), "toxic")
        .count()
        .collect()
    )
    return _calibrate_lexicon(
        lexicon, *np.array(sorted(histogram), float).reshape(-1, 3).T
    )


def _match_lexicon(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return the first column of ``texts`` (a bigint), ``n_matches``, ``density`` and ``terms`` by descending weight."""
    automaton = ahocorasick.Automaton()
    for term, weight in sorted(lexicon.weights.items(), key=lambda entry: entry[1]):
        pattern = fold(term).rstrip() if term.endswith("*") else fold(term)
        automaton.add_word(pattern, (weight, len(pattern), term))
    # An automaton cannot be empty, so add a newline as a sentinel; it never occurs in normalised text.
    for pattern in (*map(fold, lexicon.exceptions), "\n"):
        automaton.add_word(pattern, (0.0, len(pattern), pattern))
    automaton.make_automaton()

    def match_text(text: str) -> tuple[int, float, list[str]]:
        folded = fold(text)
        matches = _find_matches(automaton, folded)
        density = sum(weight for weight, _, _ in matches) / (
            folded.count(" ") - 1 + _PRIOR_WORDS
        )
        return (
            len(matches),
            density,
            [term for _, _, term in sorted(set(matches), reverse=True)],
        )

    def match_block(block: pa.RecordBatch) -> list:
        return [block[0], *zip(*map(match_text, block["text"].to_pylist()))]

    return map_blocks(
        texts,
        match_block,
        f"{texts.columns[0]} bigint, n_matches bigint, density double, terms array<string>",
    )


def _find_matches(automaton: ahocorasick.Automaton, folded: str) -> list[LexiconEntry]:
    best_by_start: dict[int, LexiconEntry] = {}
    excluded_positions: set[int] = set()
    for end, entry in chain.from_iterable(
        map(automaton.iter, {folded, strip_accents(folded)})
    ):
        weight, length, _ = entry
        start = end - length + 1
        if weight:
            best_by_start[start] = max(best_by_start.get(start, entry), entry)
        else:
            excluded_positions.update(range(start, end))
    return [
        entry
        for start, entry in sorted(best_by_start.items())
        if start not in excluded_positions
    ]


def _select_top_terms(
    totals: DataFrame, base_rate: float, max_terms: int
) -> dict[str, float]:
    n_toxic = col("toxic").cast("double")
    n_docs = col("holders")
    # Lower bound of the Wilson score interval, with z = 2.
    lower_bound = (
        n_toxic + 2 - 2 * sqrt(n_toxic * (n_docs - n_toxic) / n_docs + 1)
    ) / (n_docs + 4)
    weight = try_divide(lower_bound - base_rate, lit(1 - base_rate))
    weighted_terms = totals.filter(F.length("term") <= _MAX_TERM_LENGTH).select(
        "term", weight.alias("weight")
    )
    ranked_terms = weighted_terms.filter(col("weight") >= _MIN_WEIGHT).orderBy(
        desc("weight"), "term"
    )
    return dict(ranked_terms.limit(max_terms).collect())


def _count_terms(block: pa.RecordBatch) -> list:
    """Compute toxic and total document frequencies for each word and stem in a block, with and without accents."""
    folded = [fold(text) for text in block["text"].to_pylist()]
    words = split_words(
        pa.array(("".join({text, strip_accents(text)}) for text in folded), pa.string())
    )
    lengths = pc.utf8_length(words.distinct)
    text_ids = words.text_numbers()
    forms = [words.distinct]
    for length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words.distinct, 0, length), "*", ""
        )
        forms.append(
            pc.if_else(pc.greater_equal(lengths, length), stems, words.distinct)
        )
    terms = pa.concat_arrays(forms).dictionary_encode()
    term_ids_by_form = terms.indices.to_numpy().astype(np.int64).reshape(len(forms), -1)
    pairs = np.sort(
        (term_ids_by_form[:, words.indexes] * block.num_rows + text_ids).ravel()
    )
    term_ids, row_indices = np.divmod(pairs[find_run_starts(pairs)], block.num_rows)
    toxic_term_ids = term_ids[block["toxic"].to_numpy()[row_indices] == 1]
    return [
        terms.dictionary,
        *(
            np.bincount(ids, minlength=len(terms.dictionary))
            for ids in (toxic_term_ids, term_ids)
        ),
    ]


def _calibrate_lexicon(
    lexicon: Lexicon, sqrt_densities: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> Lexicon:
    """Fit a logistic regression to a sqrt-density histogram, weakly regularised towards the current coefficients."""
    features = np.column_stack([np.ones_like(sqrt_densities), sqrt_densities])
    prior = np.array([lexicon.intercept, lexicon.slope])
    precision = np.diag([1 / 2**2, 1 / 20**2])
    coefs = prior.copy()
    for _ in range(200):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        gradient = features.T @ (counts * (labels - probs)) - precision @ (
            coefs - prior
        )
        step = np.linalg.solve(
            features.T * (counts * probs * (1 - probs)) @ features + precision, gradient
        )
        # Damp the update: a full Newton step overshoots when the classes are nearly separable.
        coefs += step / max(1.0, np.sqrt(step @ precision @ step) * 4)
    return replace(lexicon, intercept=float(coefs[0]), slope=float(coefs[1]))
