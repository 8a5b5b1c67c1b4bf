"""Named queries that each apply one operator, with default settings, to a full corpus table.

Where part of a result can be expressed in SQL, the equivalent DuckDB statement follows the query.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, crc32, lit, replace, sha2, size, to_json

from marquee.llm import byte_bpe
from marquee.llm.class_lm import score_documents, train_class_model
from marquee.llm.decontamination import find_contamination
from marquee.llm.html_extraction import (
    bootstrap_labels,
    extract_main_text,
    train_extractor,
)
from marquee.llm.jaccard_join import cluster_near_duplicates
from marquee.llm.language_id import identify_languages, extract_language_signals
from marquee.llm.language_profiles import train_profiles
from marquee.llm.line_dedup import dedup_lines
from marquee.llm.quality_rules import build_quality_report
from marquee.llm.tables import read_corpus
from marquee.llm.text_measures import SYMBOLS, WORD_PATTERN
from marquee.llm.toxicity import learn_lexicon, score_toxicity
from marquee.llm.vocabulary import load_vocabulary

# DuckDB has no CRC-32 function, so compute the checksum of the id string bit by bit.
_CRC32_SQL = """xor(4294967295, list_reduce(
    [ascii(digit)::BIGINT FOR digit IN string_split(doc_id::VARCHAR, '')],
    lambda crc, byte: list_reduce(range(8), lambda bits, step: xor(bits >> 1, (bits & 1) * 3988292384), xor(crc, byte)),
    4294967295))"""


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_corpus(spark, data_dir, "pages")
    return extract_main_text(pages, train_extractor(bootstrap_labels(pages)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a toxicity lexicon trained with the labels of one of five folds held out."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = _is_in_fold(0, of=5)
    lexicon = learn_lexicon(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "n_matches"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a class bigram model trained with one of seven folds held out."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = _is_in_fold(2, of=7)
    model = train_class_model(docs.filter(~held_out))
    train_tokens = lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


UNIGRAM_SCORES_SQL = rf"""
WITH tokens AS (
    SELECT doc_id, {_CRC32_SQL} % 7 = 2 AS held_out,
           unnest(regexp_extract_all(translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '{WORD_PATTERN}')
                  || [' ']) AS token
    FROM documents),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(seen)::BIGINT AS train_tokens, count(*) AS n_distinct FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (train_tokens + n_distinct + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL"""


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning SHA-256 digests of the token ids and the decoded text."""
    vocabulary = load_vocabulary()
    ids_text = replace(btrim(to_json("token_ids"), lit("[]")), lit(","), lit(" "))
    return byte_bpe.encode(
        read_corpus(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(ids_text, 256).alias("ids_sha256"),
        sha2(byte_bpe.decode("token_ids", vocabulary), 256).alias("decoded_sha256"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every page and document. A document's ``source`` is used as its host."""
    docs = read_corpus(spark, data_dir, "documents")
    pages = extract_language_signals(read_corpus(spark, data_dir, "pages"))
    combined = docs.select("doc_id", col("source").alias("host"), "text").unionByName(
        pages, allowMissingColumns=True
    )
    return identify_languages(combined, ["doc_id", "page_id"], train_profiles(docs))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return cluster_near_duplicates(read_corpus(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document after removing lines that are within two edits of an earlier line."""
    return dedup_lines(read_corpus(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items each document contains."""
    return find_contamination(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the quality rules."""
    return build_quality_report(read_corpus(spark, data_dir, "documents"))


TEXT_MEASURES_SQL = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(whole, '{WORD_PATTERN}') AS words,
           len(regexp_extract_all(whole, '[{SYMBOLS}]')) AS symbols,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '{WORD_PATTERN}')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS whole FROM documents)),
windows AS (
    SELECT doc_id, unnest([{{'first': n, 'words': words[n:n + 7]}} FOR n IN range(1, len(words) - 6)]) AS own
    FROM split),
repeats AS (SELECT doc_id, own.first FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, own.words) > 1),
covered AS (SELECT doc_id, count(DISTINCT first + step) AS repeated FROM repeats, range(8) steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars,
       symbols AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)"""


def _is_in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` modulo ``of`` equals ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
