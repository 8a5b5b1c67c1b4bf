"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. Its output is
written as Parquet to the cluster's shared checkpoint directory and read back as the next stage's ``docs``.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from marquee.llm import byte_bpe
from marquee.llm.decontamination import drop_contaminated, expand_with_item_fragments
from marquee.llm.jaccard_join import drop_near_duplicates
from marquee.llm.line_dedup import drop_repeated_lines
from marquee.llm.quality_rules import drop_low_quality
from marquee.llm.tables import read_corpus
from marquee.llm.vocabulary import load_vocabulary
from marquee.session import build_session
from marquee.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty documents."""
    return drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate lines, drop documents with no remaining lines, and recompute ``n_chars``."""
    return drop_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each group of exact and near duplicates, and all documents without words."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Documents without words are kept.

    Line deduplication may already have removed part of an item, so a long fragment also counts as a match.
    """
    return drop_contaminated(
        docs, expand_with_item_fragments(read_corpus(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return ``(doc_id, token_ids, n_tokens, text)``.

    ``text`` is decoded from the token ids, so null text becomes an empty string.
    """
    vocabulary = load_vocabulary()
    decoded_text = byte_bpe.decode("token_ids", vocabulary).cast("string")
    n_tokens = size("token_ids").cast("bigint")
    return byte_bpe.encode(docs, vocabulary).withColumns(
        {"n_tokens": n_tokens, "text": decoded_text}
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table. An empty table produces an empty result."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("marquee corpus pipeline"), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
