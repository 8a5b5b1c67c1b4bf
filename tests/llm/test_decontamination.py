"""Tests for benchmark decontamination, checked against a brute-force containment search."""

from collections import Counter
from random import Random

import pytest

from marquee.llm import queries
from marquee.llm.decontamination import (
    SearchSettings,
    drop_contaminated,
    find_contamination,
)
from marquee.llm.tables import SCHEMAS
from tests.llm.support import (
    DOCS_SCHEMA,
    run_corpus_sql,
    generate_text,
    build_shingles,
    create_df_with_conflicting_columns,
    split_words,
)
from tests.support.tables import create_df, rows

BENCHMARK_SCHEMA = SCHEMAS["benchmark"]


def _build_normalized_shingles(text):
    return build_shingles(
        [
            normalized
            for word in split_words(text)
            if (normalized := "".join(filter(str.isalnum, word.lower())))
        ]
    )


def _compute_expected_contamination(docs, items):
    item_shingles = [
        (item_id, _build_normalized_shingles(text)) for item_id, text in items
    ]
    results = []
    for doc_id, text in docs:
        doc_shingles = _build_normalized_shingles(text)
        scores = {
            item_id: containment
            for item_id, shingles in item_shingles
            if (containment := len(shingles & doc_shingles) / len(shingles)) >= 0.75
        }
        results.append(
            (doc_id, bool(scores), max(scores.values(), default=0), sorted(scores))
        )
    return results


@pytest.mark.parametrize("shard_bytes", [1 << 20, 20_000])
def test_detects_complete_truncated_and_split_items_of_varying_length(
    spark, shard_bytes
):
    rng = Random(0)
    items = [
        (item_id, generate_text(item_id, rng.choice([5, 8, 12, 20, 21, 36, 90, 300])))
        for item_id in range(50)
    ]
    docs = []
    for doc_id, (_, item) in enumerate(items * 3):
        words = item.split()
        words = words[
            : rng.choice([len(words), 4 + (len(words) - 4) * 3 // 4, len(words) // 2])
        ]
        split_index = rng.choice([0, len(words) // 2])
        docs.append(
            (
                doc_id,
                " ".join(
                    [
                        generate_text(-doc_id, 900),
                        *words[:split_index],
                        generate_text("between", 200),
                        *words[split_index:],
                        "end",
                    ]
                ),
            )
        )
    settings = SearchSettings(shard_bytes=shard_bytes)
    expected = _compute_expected_contamination(docs, items)
    assert (
        rows(
            find_contamination(
                create_df(spark, DOCS_SCHEMA, docs),
                create_df(spark, BENCHMARK_SCHEMA, items),
                settings,
            )
        )
        == expected
    )
    assert {0, 0.75, 1} <= {containment for _, _, containment, _ in expected}


def test_detects_items_shorter_than_a_shingle_in_longer_texts(spark):
    items = [(count, generate_text(count, count)) for count in range(1, 6)]
    contaminated = [
        (
            count,
            f"{generate_text('before', 40)} {item.upper()}, {generate_text('after', 40)} {item}",
        )
        for count, item in items
    ]
    first, second = items[1][1].split()
    docs = [
        *contaminated,
        (6, f"{second} {first}"),
        (7, second),
        (8, f"{first} and {second}"),
    ]
    expected = [
        *((count, True, 1, [count]) for count, _ in items),
        *((doc_id, False, 0, []) for doc_id in (6, 7, 8)),
    ]
    assert (
        rows(
            find_contamination(
                create_df(spark, DOCS_SCHEMA, docs).coalesce(1),
                create_df(spark, BENCHMARK_SCHEMA, items),
            )
        )
        == expected
    )


def test_detects_items_in_scripts_without_word_separators(spark):
    # The questions and documents are synthetic.
    items = [(1, "哪一条河流经过这座城市？"), (2, "แมวกินปลา"), (3, "ねこ")]
    docs = [
        (1, "老师问哪一条河流经过这座城市没有人回答"),
        (2, "วันนี้แมวกินปลาทู"),
        (3, "あのねこです"),
        (4, "这座城市很大"),
    ]
    expected = [
        (1, True, 1, [1]),
        (2, True, 1, [2]),
        (3, True, 1, [3]),
        (4, False, 0, []),
    ]
    assert (
        rows(
            find_contamination(
                create_df(spark, DOCS_SCHEMA, docs),
                create_df(spark, BENCHMARK_SCHEMA, items),
            )
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    item = generate_text(1, 20)
    null_id_item = generate_text(2, 20)
    edge_case_items = [
        (1, item),
        (1, item),
        (2, item),
        (None, null_id_item),
        (3, None),
        (4, "?"),
        (5, "Yes"),
    ]
    items_df = create_df_with_conflicting_columns(
        spark, BENCHMARK_SCHEMA, edge_case_items
    )
    clean = [(1, None), (2, ""), (3, "eyes and no"), (4, generate_text(3, 20))]
    noisy_text = item.upper().replace(" ", "!! | ")
    long_text = f"{generate_text(4, 100_000)} {item}"
    contaminated = [
        (None, noisy_text),
        (4, long_text),
        (5, null_id_item),
        (5, null_id_item),
        (6, "yes."),
        (7, "yes and no"),
    ]
    docs_df = create_df_with_conflicting_columns(
        spark, DOCS_SCHEMA, clean + contaminated
    )
    assert rows(find_contamination(docs_df, items_df).drop("containment")) == [
        (None, True, [1, 2]),
        *((doc_id, False, []) for doc_id, _ in clean),
        *[
            (4, True, [1, 2]),
            (5, True, []),
            (5, True, []),
            (6, True, [5]),
            (7, True, [5]),
        ],
    ]
    filtered_df = drop_contaminated(docs_df, items_df)
    assert filtered_df.columns == docs_df.columns
    assert Counter(row[:2] for row in rows(filtered_df)) == Counter(clean)


def test_handles_empty_documents_or_benchmark(spark):
    records = [(1, generate_text(1, 9))]
    assert (
        rows(
            find_contamination(
                create_df(spark, DOCS_SCHEMA, []),
                create_df(spark, BENCHMARK_SCHEMA, records),
            )
        )
        == []
    )
    for items in ([], [(1, None)]):
        assert rows(
            find_contamination(
                create_df(spark, DOCS_SCHEMA, records),
                create_df(spark, BENCHMARK_SCHEMA, items),
            )
        ) == [(1, False, 0, [])]


def test_query_matches_brute_force_search(spark, corpus):
    docs, items = (
        rows(run_corpus_sql(corpus, sql))
        for sql in ("SELECT doc_id, text FROM documents", "FROM benchmark")
    )
    assert rows(
        queries.benchmark_contamination(spark, corpus)
    ) == _compute_expected_contamination(docs, items)
