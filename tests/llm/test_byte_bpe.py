"""Tests that byte-level BPE encoding matches tiktoken and round-trips through decoding."""

from collections import Counter
from hashlib import sha256
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from marquee.llm import queries
from marquee.llm.bpe_merges import merge_long_word
from marquee.llm.byte_bpe import decode, encode
from marquee.llm.vocabulary import Vocabulary, load_vocabulary
from tests.llm.support import (
    DOCS_SCHEMA,
    run_corpus_sql,
    generate_text,
    create_df_with_conflicting_columns,
)
from tests.support.tables import create_df, rows

# The last token is not reachable through any merge.
TINY_VOCABULARY = Vocabulary(
    {bytes([byte]): byte for byte in range(256)}
    | {b"aa": 256, b"aab": 257, b"xyz": 258}
)


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary, tiktoken_ids):
    rng = Random(0)
    fragments = [
        *"ab eé'st 09\n\r\t.,😀中\x00\x1c\x85\xa0 \U00031350",
        "  ",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)
    ]
    char_runs = [
        char * count for char in "a =é" for count in (3, 7, 255, 256, 257, 5_000)
    ]
    texts = [
        None,
        "",
        *random_texts,
        *char_runs,
        generate_text(1, 4_000).replace(" ", ""),
        f"{generate_text(2, 500)}\n" * 200,
    ]
    records = [*enumerate(texts), (None, "twice"), (None, "twice")]
    encoded = encode(
        create_df_with_conflicting_columns(spark, DOCS_SCHEMA, records),
        vocabulary,
        common_words=200,
    )
    assert len(encoded._jdf.queryExecution().executedPlan().toString()) < 50_000
    actual = rows(encoded.withColumn("decoded", decode("token_ids", vocabulary)))
    assert Counter(
        (doc_id, *ids, decoded) for doc_id, ids, decoded in actual
    ) == Counter(
        (doc_id, *tiktoken_ids(text or ""), (text or "").encode())
        for doc_id, text in records
    )


def test_tied_merges_apply_left_to_right_and_exact_match_is_one_token(spark):
    docs = create_df(spark, DOCS_SCHEMA, enumerate(["aaa", "aaaab", "xyz", "xyzz"]))
    assert [ids for _, ids in rows(encode(docs, TINY_VOCABULARY))] == [
        [256, 97],
        [256, 257],
        [258],
        list(b"xyzz"),
    ]
    assert rows(encode(docs.limit(0), TINY_VOCABULARY)) == []


@settings(deadline=None, database=None)
@given(st.text("aeinrsté", min_size=1, max_size=80))
def test_heap_merge_matches_tiktoken(vocabulary, tiktoken_ids, word):
    assert merge_long_word(word.encode(), vocabulary.ranks) == tiktoken_ids(word)


def test_decode_preserves_invalid_utf8_and_replaces_unknown_ids(spark):
    encoded = create_df(
        spark,
        "doc_id int, ids array<int>",
        enumerate([[0xC3], [97, 999, -1, None], [], None]),
    )
    decoded = [
        text
        for _, text in rows(
            encoded.select("doc_id", decode(col("ids"), TINY_VOCABULARY).alias("text"))
        )
    ]
    assert decoded == [b"\xc3", "a���".encode(), b"", None]


def test_rank_file_must_cover_every_byte(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="not byte-level"):
        load_vocabulary(tmp_path / "ranks")


def test_round_trip_query_digests_match_tiktoken_ids_and_source_text(
    spark, corpus, tiktoken_ids
):
    def compute_digests(text):
        ids = tiktoken_ids(text)
        return (
            len(ids),
            sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    docs = rows(run_corpus_sql(corpus, "SELECT doc_id, text FROM documents"))
    assert rows(queries.bpe_round_trip(spark, corpus)) == [
        (doc_id, *compute_digests(text)) for doc_id, text in docs
    ]
