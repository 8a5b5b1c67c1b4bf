"""Tests for the Jaccard similarity join, checked against a brute-force pairwise comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from marquee.llm import jaccard_join, queries, shingle_blocks
from marquee.llm.count_tree import (
    CountTree,
    build_count_vectors,
    compute_intersection_sizes,
)
from marquee.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from marquee.session import session_settings
from tests.llm.support import (
    DOCS_SCHEMA,
    NO_BROADCAST_CONF,
    run_corpus_sql,
    split_lowercase_words,
    generate_text,
    build_shingles,
    create_df_with_conflicting_columns,
)
from tests.support.tables import create_df, rows


def _compute_expected_components(records, percent=75):
    shingle_sets = {
        doc_id: {
            hash(shingle) for shingle in build_shingles(split_lowercase_words(text))
        }
        for doc_id, text in records
    }
    component_ids, link_counts = {doc_id: doc_id for doc_id in shingle_sets}, Counter()
    for (left_id, left), (right_id, right) in combinations(
        sorted(shingle_sets.items(), key=lambda entry: len(entry[1])), 2
    ):
        overlap = len(left & right) if 100 * len(left) >= percent * len(right) else 0
        if overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap):
            link_counts.update((left_id, right_id))
            low, high = sorted((component_ids[left_id], component_ids[right_id]))
            component_ids = {
                doc_id: low if label == high else label
                for doc_id, label in component_ids.items()
            }
    return sorted(
        (doc_id, len(shingles), component_ids[doc_id], link_counts[doc_id])
        for doc_id, shingles in shingle_sets.items()
    )


def _generate_near_duplicates():
    """Generate clustered and chained near-duplicates, boilerplate-heavy texts, and pairs exactly at the threshold."""
    rng = Random(0)
    base_words = generate_text("base", 70).split()
    chain_words = generate_text("chain", 200).split()
    boilerplate = generate_text(0, 60)
    clustered = [
        " ".join(
            word if rng.random() > 0.015 else generate_text(n, 1) for word in base_words
        )
        for n in range(120)
    ]
    chained = [" ".join(chain_words[start : start + 60]) for start in range(0, 140, 7)]
    padded = [f"{generate_text(n, n)} {boilerplate}" for n in range(1, 40)]
    threshold_words = generate_text("edge", 12).split()
    texts = [
        *clustered,
        *chained,
        *padded,
        *(" ".join(threshold_words[:n]) for n in (7, 8, 10, 12)),
        "A b",
        "a\tB ",
        "É",
        "é",
    ]
    # Texts differing only in their suffix, which match directly, only through a third text, or not at all.
    texts += [
        f"{generate_text(-suffix_length, 34)} {generate_text((suffix_length, n), suffix_length)}"
        for suffix_length in (1, 7, 8)
        for n in (0, 0, 1, 2)
    ] + [generate_text(-7, 34)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("percent", "session"), [(75, NO_BROADCAST_CONF), (90, {})])
def test_components_and_link_counts_are_exact(spark, monkeypatch, percent, session):
    monkeypatch.setattr(shingle_blocks, "LEAST_COMMON_HOLDERS", 30)
    settings = JoinSettings(Fraction(percent, 100), shingles_per_piece=12_000)
    with session_settings(spark, session):
        actual = rows(
            cluster_near_duplicates(
                create_df(spark, DOCS_SCHEMA, _generate_near_duplicates()).repartition(
                    3
                ),
                settings,
            )
        )
    assert actual == _compute_expected_components(_generate_near_duplicates(), percent)


def test_documents_differing_only_by_unique_number_skip_tile_search(spark, monkeypatch):
    def fail_on_search(*_):
        raise AssertionError("twins met in a tile")

    monkeypatch.setattr(jaccard_join, "_search_tile", fail_on_search)
    docs_df = spark.range(5_000).selectExpr(
        "id AS doc_id", f"concat('{generate_text(1, 40)} ', id) AS text"
    )
    assert rows(
        cluster_near_duplicates(docs_df).groupBy("component_id", "n_links").count()
    ) == [(0, 4_999, 5_000)]


def test_count_tree_returns_all_matches_with_few_false_positives():
    rng = np.random.default_rng(0)
    shingle_sets = [
        rng.integers(-(2**62), 2**62, size) for size in rng.integers(20, 200, 300)
    ]
    shingle_sets += [
        shingles[: len(shingles) * 4 // 5] for shingles in shingle_sets[:50]
    ]
    vectors = build_count_vectors(shingle_sets, 64)
    pairs = CountTree(vectors).candidates(vectors, Fraction(3, 4))
    pairs = pairs[:, pairs[0] < pairs[1]]
    assert {(index, 300 + index) for index in range(50)} <= set(zip(*pairs.tolist()))
    assert pairs.shape[1] < 100
    assert compute_intersection_sizes(shingle_sets, pairs).tolist() == [
        len(np.intersect1d(shingle_sets[a], shingle_sets[b])) for a, b in pairs.T
    ]


def test_handles_edge_case_rows(spark):
    text = generate_text(1, 30)
    other_text = generate_text(2, 30)
    long_text = generate_text(3, 100_000)
    unique_records = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, text),
        (4, other_text),
        (6, long_text),
    ]
    docs_df = create_df_with_conflicting_columns(
        spark,
        DOCS_SCHEMA,
        [
            *unique_records,
            (None, text),
            (4, text),
            (5, text.upper()),
            (7, f"{long_text} more"),
        ],
    )
    assert Counter(rows(cluster_near_duplicates(docs_df))) == Counter(
        [
            (1, 0, 1, 0),
            (2, 0, 2, 0),
            (3, 0, 3, 0),
            (4, 26, 4, 0),
            (6, 99_996, 6, 1),
            (7, 99_997, 6, 1),
        ]
        + [(doc_id, 26, 4, 3) for doc_id in (None, 4, 4, 5)]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row[:2] for row in rows(deduplicated_df)) == Counter(unique_records)


@pytest.mark.parametrize("records", [[], [(1, None)]])
def test_input_without_words_has_no_links(spark, records):
    assert rows(
        cluster_near_duplicates(create_df(spark, DOCS_SCHEMA, records))
    ) == _compute_expected_components(records)


def test_query_matches_brute_force_comparison(spark, corpus):
    records = rows(run_corpus_sql(corpus, "SELECT doc_id, text FROM documents"))
    assert rows(
        queries.near_duplicate_classes(spark, corpus)
    ) == _compute_expected_components(records)
