"""Tests for the corpus query CLI."""

from marquee.llm.__main__ import main
from marquee.llm.tables import read_corpus
from tests.support.tables import rows


def test_cli_writes_one_row_per_document(spark, corpus, tmp_path):
    main(["benchmark_contamination", corpus, "--output", f"{tmp_path}/out"], spark)
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert rows(output_df.select("doc_id")) == rows(
        read_corpus(spark, corpus, "documents").select("doc_id")
    )
