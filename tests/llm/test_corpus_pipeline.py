"""End-to-end pipeline tests on a corpus with one synthetic case per stage."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from marquee.llm.tables import SCHEMAS
from marquee.workspace import materialize
from tests.llm.support import generate_text, create_df_with_conflicting_columns
from tests.support.tables import create_arrow_table, rows

ITEM = generate_text("item", 25)
FOOTER = generate_text("footer", 8)


@pytest.fixture
def data_dir(spark, tmp_path):
    pq.write_table(
        create_arrow_table(SCHEMAS["benchmark"], [(1, ITEM), (None, None)]),
        tmp_path / "benchmark.parquet",
    )
    pq.write_table(
        create_arrow_table(SCHEMAS["documents"], []), tmp_path / "documents.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_expected_docs_from_previous_output(
    spark, data_dir, tiktoken_ids
):
    clean_records = [
        (None, generate_text(0, 30)),
        (1, f"{generate_text(1, 80)}\n{FOOTER}"),
        (2, generate_text(2, 5_000)),
    ]
    dirty_records = [
        (3, None),
        (4, ""),
        (5, generate_text(5, 40).upper()),
        (6, clean_records[1][1]),
        (7, f"{generate_text(1, 80)} one more"),
    ]
    dirty_records += [
        (8, f"{generate_text(8, 50)} {ITEM}"),
        (9, f"{generate_text(9, 30)}\n{FOOTER}!"),
        clean_records[2],
    ]
    docs = create_df_with_conflicting_columns(
        spark,
        SCHEMAS["documents"],
        [(*row, None, None, None) for row in clean_records + dirty_records],
    )
    columns, removed_ids = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage_input, docs = docs, materialize(stage(spark, docs, data_dir), name)
        removed_ids[name] = [
            doc_id
            for (doc_id,) in rows(
                stage_input.select("doc_id").exceptAll(docs.select("doc_id"))
            )
        ]
    assert list(removed_ids.values()) == [[3, 4, 5], [6], [2, 7], [8], []]
    assert stage_input.filter("n_chars IS DISTINCT FROM length(text)").isEmpty()
    expected = [*clean_records, (9, generate_text(9, 30))]
    assert rows(docs) == [
        (doc_id, ids := tiktoken_ids(text), len(ids), text) for doc_id, text in expected
    ]


def test_benchmark_item_is_detected_after_line_dedup_removes_its_inner_lines(
    spark, tmp_path
):
    long_first_line_item = "\n".join(
        [generate_text("a", 15), generate_text("b", 40), generate_text("c", 3)]
    )
    short_outer_lines_item = "\n".join(
        [generate_text("d", 8), generate_text("e", 40), generate_text("f", 8)]
    )
    items = [(1, long_first_line_item), (2, short_outer_lines_item)]
    pq.write_table(
        create_arrow_table(SCHEMAS["benchmark"], items), tmp_path / "benchmark.parquet"
    )
    passages = [
        long_first_line_item,
        long_first_line_item,
        short_outer_lines_item,
        short_outer_lines_item,
        generate_text("c", 3),
    ]
    records = [
        (
            i,
            f"{generate_text(i, 30)} {passage} {generate_text(i + 10, 30)}",
            None,
            None,
            None,
        )
        for i, passage in enumerate(passages)
    ]
    docs = create_df_with_conflicting_columns(spark, SCHEMAS["documents"], records)
    deduplicated = corpus_pipeline.remove_repeated_lines(spark, docs, str(tmp_path))
    assert [
        text.count("\n") for _, text in rows(deduplicated.select("doc_id", "text"))
    ] == [2, 1, 2, 1, 0]
    assert rows(
        corpus_pipeline.remove_benchmark_leaks(
            spark, deduplicated, str(tmp_path)
        ).select("doc_id")
    ) == [(4,)]


def test_empty_corpus_passes_through_all_stages(spark, data_dir):
    assert rows(corpus_pipeline.run(spark, data_dir)) == []
