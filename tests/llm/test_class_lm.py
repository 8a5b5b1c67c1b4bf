"""Tests for the class-based bigram model against a count-based reference implementation."""

import math
from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from marquee.llm import bigram_links, class_lm, exchange, queries
from marquee.llm.class_lm import (
    END_TOKEN,
    ModelSettings,
    score_documents,
    train_class_model,
)
from marquee.llm.exchange import exchange_classes, compute_likelihood_gains
from tests.llm.support import (
    DOCS_SCHEMA,
    run_corpus_sql,
    split_lowercase_words,
    generate_text,
    create_df_with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, create_df, rows

WORD_CLASSES = [["the", "a", "one"], ["cat", "dog", "owl"], ["runs", "eats", "naps"]]
SMALL_SETTINGS = ModelSettings(classes=6, ending_pools=3, passes=14, head_words=12)


@pytest.fixture(scope="module")
def texts():
    rng = Random(0)
    sentences = [
        " ".join(rng.choice(words) for _ in range(5) for words in WORD_CLASSES)
        for _ in range(150)
    ]
    return [
        *sentences,
        None,
        "",
        generate_text(1, 20),
        generate_text(1, 10).upper(),
        "É é " + "x" * 100,
    ]


@pytest.fixture(scope="module")
def model(spark, texts):
    return train_class_model(
        create_df_with_conflicting_columns(spark, DOCS_SCHEMA, enumerate(texts)),
        SMALL_SETTINGS,
    )


def _get_word_classes(model, words):
    return model.class_of_unit[
        class_lm._map_words_to_units(
            pa.array(words), model.clustered.value, model.settings
        )
    ].tolist()


def test_words_in_different_contexts_get_different_classes(model):
    class_sets = [set(_get_word_classes(model, words)) for words in WORD_CLASSES]
    assert len(set.union(*class_sets)) == sum(map(len, class_sets))


def test_each_frequent_word_gets_its_own_unit(spark):
    frequent_words = [*(f"w{i}ing" for i in range(7_000)), "x" * 100]
    docs = create_df(
        spark, DOCS_SCHEMA, enumerate([" ".join(frequent_words)] * 5 + ["seldom"])
    ).coalesce(2)
    trained = train_class_model(docs, ModelSettings(passes=0))
    *units, rare_unit = class_lm._map_words_to_units(
        pa.array([*frequent_words, "seldom"]), trained.clustered.value, trained.settings
    )
    assert len(set(units)) == len(
        frequent_words
    ) and rare_unit < trained.settings.ending_pools <= min(units)


def test_two_passes_evaluate_each_unit_once_with_complete_counts(spark, monkeypatch):
    candidates, original_moves = [], exchange._moves
    monkeypatch.setattr(
        exchange,
        "_moves",
        lambda *args: candidates.extend(args[0].collect()) or original_moves(*args),
    )
    monkeypatch.setattr(exchange, "_UNITS_PER_GROUP", 16)
    ring = Random(0).sample(range(100), 100)
    records = [
        (ring[i], ring[(i + step) % 100], 1 + step)
        for i in range(100)
        for step in range(3)
    ]
    bigrams = create_df(spark, "first int, second int, count bigint", records).coalesce(
        2
    )
    assignments = exchange_classes(bigrams, 100, 4, 2)
    assert sorted((row.unit, sum(row.sums)) for row in candidates) == [
        (unit, 11) for unit in range(100)
    ]
    assert set(np.flatnonzero(assignments != np.arange(100) % 4) // 16) == set(range(7))


def test_passes_read_one_row_per_shard_and_frequent_unit_spans_shards(
    spark, monkeypatch
):
    rng = Random(0)
    records = [(0, unit, 2**33) for unit in range(600)]
    records += [
        (rng.randrange(600), rng.randrange(600), rng.randrange(1, 9))
        for _ in range(600)
    ]
    bigrams = create_df(spark, "first int, second int, count bigint", records).coalesce(
        1
    )
    baseline_classes = exchange_classes(bigrams, 600, 4, 2)
    monkeypatch.setattr(bigram_links, "_LINKS_PER_SHARD", 400)
    links = bigram_links.to_link_shards(bigrams, 4)
    shards = links.toArrow()
    assert shards.num_rows == 6
    assert (
        sum(0 in bigram_links.unpack_shard(shards, row, "after")[0] for row in range(6))
        == 3
    )
    assert exchange_classes(links, 600, 4, 2).tolist() == baseline_classes.tolist()
    expected = np.zeros((4, 4))
    for first, second, count in records:
        expected[baseline_classes[first], baseline_classes[second]] += count
    assert (
        exchange.count_class_bigrams(links, baseline_classes, 4).tolist()
        == expected.tolist()
    )


def test_batched_reassignment_matches_per_group_reassignment():
    rng = np.random.default_rng(0)
    class_bigrams = rng.integers(0, 40, (4, 4)).astype(float)
    unit_counts = rng.poisson(0.7, (50, 9)).astype(float)
    initial_classes = rng.integers(0, 4, 50)
    group_starts = np.array([0, 7, 35])
    per_group = [
        exchange._reassign_units(
            initial_classes[start:end],
            class_bigrams,
            unit_counts[start:end],
            group_starts[:1],
        )
        for start, end in pairwise([*group_starts, 50])
    ]
    assert (
        exchange._reassign_units(
            initial_classes, class_bigrams, unit_counts, group_starts
        ).tolist()
        == np.concatenate(per_group).tolist()
    )


def test_gain_equals_change_in_log_likelihood():
    def log_likelihood(class_bigrams):
        return sum(
            sign * (n * np.log(n)).sum()
            for sign, n in (
                (1, class_bigrams),
                (-1, class_bigrams.sum(0)),
                (-1, class_bigrams.sum(1)),
            )
        )

    rng = np.random.default_rng(0)
    class_bigrams, (successors, predecessors) = rng.integers(
        1, 9, (4, 4)
    ), rng.integers(0, 5, (2, 4))
    updated_bigrams = [
        class_bigrams
        + np.outer(one_hot, successors + 3 * one_hot)
        + np.outer(predecessors, one_hot)
        for one_hot in np.eye(4)
    ]
    assert np.diff(
        compute_likelihood_gains(class_bigrams, successors, predecessors, 3)
    ) == pytest.approx(np.diff([*map(log_likelihood, updated_bigrams)]))


def test_scores_match_reference_including_edge_cases(spark, model, texts):
    train_tokens = [
        token for text in texts for token in (*split_lowercase_words(text), END_TOKEN)
    ]
    token_counts = Counter(train_tokens)
    classes = _get_word_classes(model, train_tokens)
    class_counts = Counter(classes)
    class_vocab_sizes = Counter(_get_word_classes(model, list(token_counts)))
    class_bigrams = Counter(pairwise([classes[-1], *classes]))

    def compute_expected_row(doc_id, text):
        tokens = [*split_lowercase_words(text), END_TOKEN]
        score = 0
        for token, (previous_class, token_class) in zip(
            tokens, pairwise(_get_word_classes(model, [END_TOKEN, *tokens]))
        ):
            transition_prob = (
                class_bigrams[previous_class, token_class]
                + 200 * (class_counts[token_class] + 1) / (len(train_tokens) + 6)
            ) / (class_counts[previous_class] + 200)
            score += math.log10(
                transition_prob
                * (token_counts[token] + 0.5)
                / (
                    class_counts[token_class]
                    + 0.5 * (class_vocab_sizes[token_class] + 1)
                )
            )
        base_score = sum(
            math.log10(
                (token_counts[token] + 1) / (len(train_tokens) + len(token_counts) + 1)
            )
            for token in tokens
        )
        n_known = sum(token in token_counts for token in tokens)
        return (
            doc_id,
            len(tokens),
            n_known,
            *map(pytest.approx, (base_score, score, 10 ** (-score / len(tokens)))),
        )

    long_text = f"{generate_text(1, 30)} the cat naps " * 3_000
    records = [
        (None, "The OWL"),
        (1, None),
        (2, " \n"),
        (3, texts[-1]),
        (3, long_text),
        (4, generate_text(1, 25)),
    ]
    scored = score_documents(
        create_df_with_conflicting_columns(spark, DOCS_SCHEMA, [*records, records[-1]]),
        model,
    )
    assert rows(scored) == [compute_expected_row(*record) for record in records]


def test_empty_training_set_produces_uniform_model(spark):
    docs = create_df(spark, DOCS_SCHEMA, [(1, "a b")])
    untrained = train_class_model(docs.limit(0), ModelSettings(classes=10, passes=1))
    assert rows(score_documents(docs, untrained)) == [
        pytest.approx((1, 3, 0, 0, -3, 10))
    ]
    assert rows(score_documents(docs.limit(0), untrained)) == []


def test_query_matches_reference_sql_and_beats_unigram_baseline_on_held_out_docs(
    spark, corpus
):
    result = queries.language_model_scores(spark, corpus).toArrow()
    assert_same_rows(
        result.drop_columns(["score", "perplexity"]),
        run_corpus_sql(corpus, queries.UNIGRAM_SCORES_SQL),
    )
    held_out = result.filter(result["held_out"]).to_pandas()
    assert held_out.score.sum() > held_out.base_score.sum()
