"""Tests for line deduplication, checked against a brute-force comparison with all earlier lines."""

from collections import Counter
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm import line_dedup, queries
from marquee.llm.edit_distance import (
    prefilter_by_edit_distance,
    is_within_edit_distance,
)
from marquee.llm.line_dedup import LineDedupSettings, dedup_lines, drop_repeated_lines
from marquee.session import session_settings
from tests.llm.support import (
    DOCS_SCHEMA,
    NO_BROADCAST_CONF,
    run_corpus_sql,
    edit_distance,
    generate_text,
    create_df_with_conflicting_columns,
    split_words,
)
from tests.support.tables import create_df, rows


@settings(max_examples=1_000, deadline=None, database=None)
@given(st.text("ab😀", max_size=12), st.text("ab😀", max_size=12), st.integers(0, 5))
def test_banded_edit_distance_matches_full_matrix(first, second, max_distance):
    assert is_within_edit_distance(first, second, max_distance) == (
        edit_distance(first, second) <= max_distance
    )
    assert prefilter_by_edit_distance(
        [first], [second], max_distance
    ).all() or not is_within_edit_distance(first, second, max_distance)


def _apply_random_edits(rng, line, num_edits):
    for _ in range(num_edits):
        position = rng.randrange(len(line) + 1)
        line = (
            line[:position]
            + rng.choice(["", "x", "é", "😀"])
            + line[position + rng.randrange(2) :]
        )
    return line


def _compute_expected_dedup(texts, max_distance):
    seen_long_lines, seen_lines, results = [], set(), []
    for doc_id, text in enumerate(texts):
        retained_lines = []
        for line in text.split("\n"):
            if line not in seen_lines and (
                len(line) < 20
                or not any(
                    is_within_edit_distance(line, other, max_distance)
                    for other in seen_long_lines
                )
            ):
                retained_lines.append(line)
            seen_lines.update([line] if split_words(line) else [])
            seen_long_lines += [line] * (len(line) >= 20)
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                text.count("\n") + 1 - len(retained_lines),
            )
        )
    return results


@pytest.mark.parametrize(
    ("most", "session"), [(0, {}), (2, NO_BROADCAST_CONF), (3, {})]
)
def test_removes_only_lines_within_edit_distance_of_earlier_line(spark, most, session):
    rng = Random(most)
    originals = [generate_text(seed, 8)[: rng.randint(18, 34)] for seed in range(60)]
    templated_lines = [
        f"posted in the general forum by {generate_text(seed, 1, 'ab')}"
        for seed in range(40)
    ]
    templated_lines += [
        f"one last letter varies {chr(code_point)}"
        for code_point in range(0x4E00, 0x4E30)
    ]
    lines = [
        _apply_random_edits(rng, line, rng.randrange(5))
        for line in [*rng.choices(originals, k=300), *templated_lines]
    ] + templated_lines
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)]
    with session_settings(spark, session):
        actual = rows(
            dedup_lines(
                create_df(spark, DOCS_SCHEMA, enumerate(texts)),
                LineDedupSettings(most, chars_per_piece=30_000),
            )
        )
    assert actual == _compute_expected_dedup(texts, most)


@pytest.mark.parametrize("session", [{}, NO_BROADCAST_CONF])
def test_short_lines_count_as_content_unless_exact_duplicates(spark, session):
    long_line = generate_text(1, 9)
    texts = [
        f"Home\n \n{long_line}",
        "Home\n \nHose",
        f"{long_line}\nMine",
        "Home\n\nMine",
        "Top\nTop",
    ]
    docs_df = create_df(spark, DOCS_SCHEMA, enumerate(texts))
    expected = [
        (0, texts[0], 0),
        (1, " \nHose", 1),
        (2, "Mine", 1),
        (3, "", 2),
        (4, "Top", 1),
    ]
    with session_settings(spark, session):
        assert rows(dedup_lines(docs_df)) == expected
        assert rows(drop_repeated_lines(docs_df)) == [
            (doc_id, text) for doc_id, text, _ in expected if text
        ]


def test_templated_lines_avoid_all_pairs_comparison(spark, monkeypatch):
    block_dfs = []
    original_map_tiles = line_dedup.map_tiles
    monkeypatch.setattr(
        line_dedup,
        "map_tiles",
        lambda *args: block_dfs.append(args[0]) or original_map_tiles(*args),
    )
    monkeypatch.setattr(line_dedup, "settled", lambda spark, label, build: build())
    line_expr = "concat('Your order has been received and has the tracking number ', left(md5(string(id)), 15))"
    docs_df = spark.range(5_000).selectExpr("id AS doc_id", f"{line_expr} AS text")
    assert dedup_lines(docs_df).filter("n_removed > 0").isEmpty()
    assert max(size for _, size in rows(block_dfs[0].groupBy("block").count())) < 10


def test_handles_edge_case_rows(spark):
    unshared_line = generate_text(1, 9)
    shared_line = generate_text(2, 9)
    long_line = generate_text(3, 50_000)
    records = [
        *[(1, None), (2, ""), (3, "ok\n\nok\n"), (None, f"{shared_line}\nok")],
        *[
            (4, shared_line),
            (4, shared_line),
            (4, f"{unshared_line}\n{shared_line}\n{unshared_line}"),
            (5, long_line),
            (6, f"x{long_line}y"),
        ],
    ]
    docs_df = create_df_with_conflicting_columns(spark, DOCS_SCHEMA, records)
    unchanged = [(1, None), (2, ""), (4, shared_line), (4, shared_line), (5, long_line)]
    expected = [
        *((*row, 0) for row in unchanged),
        (3, "ok\n\n", 1),
        (None, "", 2),
        (4, unshared_line, 2),
        (6, "", 1),
    ]
    assert Counter(rows(dedup_lines(docs_df))) == Counter(expected)
    deduplicated_df = drop_repeated_lines(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row[:2] for row in rows(deduplicated_df)) == Counter(
        [*unchanged, (3, "ok\n\n"), (4, unshared_line)]
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(dedup_lines(create_df(spark, DOCS_SCHEMA, []))) == []


def test_query_removes_duplicates_and_line_counts_reconcile(spark, corpus):
    input_rows = rows(run_corpus_sql(corpus, "SELECT doc_id, text FROM documents"))
    output_rows = rows(queries.deduplicated_lines(spark, corpus))
    output_lines = [
        line
        for _, text, _ in output_rows
        for line in text.split("\n")
        if split_words(line)
    ]
    input_lines = [
        line for _, text in input_rows for line in text.split("\n") if split_words(line)
    ]
    assert len(output_rows) == len(input_rows) and len(output_lines) == len(
        set(output_lines)
    ) > 0.95 * len(set(input_lines))
    assert len(output_lines) + sum(
        num_removed for *_, num_removed in output_rows
    ) == len(input_lines)
