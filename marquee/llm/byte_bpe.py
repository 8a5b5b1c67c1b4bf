"""Byte-level BPE encoding and decoding of whole documents, without shuffling any text.

Merges are applied per distinct word, not per occurrence. The most frequent words in a sample are encoded once for
the whole job, and every other word once per block of texts that contains it. Sampling only affects where a word is
encoded, never its token ids.
"""

from __future__ import annotations

import base64
import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    desc,
    flatten,
    from_json,
    get,
    inline,
    length,
    lit,
    struct,
    transform,
    zip_with,
)

from marquee.llm.batches import (
    collect_compressed,
    map_blocks,
    lengths_to_offsets,
    decompress_tables,
)
from marquee.llm.bpe_merges import (
    MAX_SQL_MERGE_BYTES,
    build_byte_id_lookup,
    merge_long_word,
    merge_word,
    build_rank_map,
)
from marquee.llm.frames import bind, sanitise_text
from marquee.llm.vocabulary import Vocabulary
from marquee.operators.sizing import chunk_count
from marquee.workspace import materialize

MAX_COMMON_WORDS = 500_000
SAMPLE_ROWS = 30_000

# Bounds the size of the broadcast table of common words, as each input byte yields at most four bytes of ids.
_MAX_COMMON_WORD_BYTES = 24
_MIN_WORDS_PER_TASK = 20_000

# A text is a list of segments: either the ids of a run of encoded words, or the index of one unencoded word.
_BLOCK_SCHEMA = "docs array<struct<doc_id: bigint, runs: array<array<int>>, places: array<int>>>, words array<binary>"


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    common_words: int = MAX_COMMON_WORDS,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Encode each ``(doc_id, text)`` row as ``(doc_id, token_ids)``, without special tokens.

    Null or empty text yields no tokens. Texts and words are never truncated. Null ids and duplicate rows are
    preserved, ties between merges go to the leftmost pair, and extra columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("bigint"), sanitise_text().alias("text"))
    # Spark retains a description of every plan. Storing the large literal in a local relation keeps it out of that.
    rank_subquery = (
        docs.sparkSession.sql("VALUES (0)")
        .select(build_rank_map(vocabulary.ranks).alias("merges"))
        .scalar()
    )
    merges = col("merges")
    byte_ids = build_byte_id_lookup(vocabulary.ranks)
    common_df = _find_common_words(
        texts, vocabulary.pattern, common_words, sample_rows
    ).withColumn("merges", rank_subquery)
    common_ids = bind(
        merges, lambda rank_map: merge_word(col("word"), byte_ids, rank_map)
    )

    def encode_words(rank_map: Column) -> Column:
        return transform("words", lambda word: merge_word(word, byte_ids, rank_map))

    def assemble_docs(word_ids: Column) -> Column:
        def resolve_segments(doc: Column) -> Column:
            segments = zip_with(
                doc["runs"],
                doc["places"],
                lambda run, i: coalesce(get(word_ids, i), run),
            )
            return struct(doc["doc_id"].alias("doc_id"), segments.alias("parts"))

        return transform("docs", resolve_segments)

    blocks = _build_word_blocks(
        texts, vocabulary, common_df.select("word", common_ids.alias("ids"))
    )
    blocks = blocks.withColumn("merges", rank_subquery)
    doc_segments = blocks.select(
        inline(bind(bind(merges, encode_words), assemble_docs)).alias("doc_id", "parts")
    )
    return doc_segments.select("doc_id", flatten("parts").alias("token_ids"))


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. A null array yields null, and a null or unknown id yields U+FFFD."""
    base64_by_id = {
        rank: base64.b64encode(token).decode()
        for token, rank in vocabulary.ranks.items()
    }
    tokens_json = json.dumps(
        [base64_by_id.get(rank) for rank in range(max(base64_by_id) + 1)],
        separators=(",", ":"),
    )
    token_lookup = from_json(lit(tokens_json), "array<binary>")
    tokens = transform(token_ids, lambda token_id: get(token_lookup, token_id))
    # Only strings can be joined in one pass. Neither the casts nor the join validate or alter the bytes.
    return array_join(
        tokens.cast("array<string>"), "", "\N{REPLACEMENT CHARACTER}"
    ).cast("binary")


def _pretokenize(texts: pa.Array, pattern: str) -> tuple[pa.DictionaryArray, list[int]]:
    """Return all matches of ``pattern``, dictionary-encoded, and the match count for each text.

    This runs in Python because JVM regexes support an older Unicode version than tokenizers do.
    """
    find_words = regex.compile(pattern).findall
    words_per_text = [
        pa.array(find_words(text, concurrent=False), pa.binary())
        for text in texts.to_pylist()
    ]
    return pa.concat_arrays(words_per_text).dictionary_encode(), [
        len(words) for words in words_per_text
    ]


def _find_common_words(
    texts: DataFrame, pattern: str, max_words: int, sample_rows: int
) -> DataFrame:
    def count_words(block: pa.RecordBatch) -> list:
        words, counts = _pretokenize(block["text"], pattern)[0].value_counts().flatten()
        return [words.dictionary_decode(), counts]

    sample = texts.sample(min(sample_rows / max(texts.count(), 1), 1.0), seed=0)
    counts_df = map_blocks(sample, count_words, "word binary, count bigint").filter(
        length("word") <= _MAX_COMMON_WORD_BYTES
    )
    ranked = (
        counts_df.groupBy("word")
        .agg(F.sum("count").alias("count"))
        .orderBy(desc("count"), length("word"))
    )
    num_tasks = min(
        texts.sparkSession.sparkContext.defaultParallelism,
        chunk_count(max_words, _MIN_WORDS_PER_TASK),
    )
    return materialize(
        ranked.limit(max_words).select("word").repartition(num_tasks), "words"
    )


def _build_word_blocks(
    texts: DataFrame, vocabulary: Vocabulary, common_df: DataFrame
) -> DataFrame:
    """Return one row per block, with its segmented texts and the distinct words that still need encoding.

    Words in ``common_df``, single-token words and words too long to merge in SQL are resolved to token ids here.
    """
    sc = texts.sparkSession.sparkContext
    pattern = vocabulary.pattern
    common_bc = sc.broadcast(collect_compressed(common_df))
    ranks_bc = sc.broadcast(vocabulary.ranks)
    lookup_cache: list[pa.Table] = []

    def segment_block(block: pa.RecordBatch) -> list:
        ranks = ranks_bc.value
        if not lookup_cache:
            # A word that is in the vocabulary maps to that single token, regardless of what merging would produce.
            tokens = _build_token_id_table(
                {token: [rank] for token, rank in ranks.items()}
            )
            lookup_cache.append(
                pa.concat_tables(
                    [tokens, *decompress_tables(common_bc.value, tokens.schema)]
                ).combine_chunks()
            )
        dict_array, lengths = _pretokenize(block["text"], pattern)
        words, (lookup,) = dict_array.dictionary, lookup_cache
        if long_words := words.filter(
            pc.greater(pc.binary_length(words), MAX_SQL_MERGE_BYTES)
        ).to_pylist():
            lookup = pa.concat_tables(
                [
                    lookup,
                    _build_token_id_table(
                        {word: merge_long_word(word, ranks) for word in long_words}
                    ),
                ]
            )
        ids = lookup["ids"].take(pc.index_in(words, lookup["word"])).combine_chunks()
        segments = _split_at_unencoded_words(
            ids, dict_array.indices.to_numpy(), lengths_to_offsets(lengths)
        )
        docs = pa.StructArray.from_arrays(
            [block["doc_id"], *segments], names=["doc_id", "runs", "places"]
        )
        return [
            pa.ListArray.from_arrays([0, len(values)], values)
            for values in (docs, words.filter(ids.is_null()))
        ]

    return map_blocks(texts, segment_block, _BLOCK_SCHEMA)


def _build_token_id_table(ids: dict[bytes, list[int]]) -> pa.Table:
    return pa.table(
        {
            "word": pa.array(ids.keys(), pa.binary()),
            "ids": pa.array(ids.values(), pa.list_(pa.int32())),
        }
    )


def _split_at_unencoded_words(
    ids: pa.ListArray, word_indices: np.ndarray, text_offsets: np.ndarray
) -> list[pa.ListArray]:
    """Split ``word_indices`` into segments at text boundaries and around each word whose ``ids`` are still null."""
    is_unencoded = ids.is_null().to_numpy(zero_copy_only=False)
    unencoded_positions = np.flatnonzero(is_unencoded[word_indices])
    splits = np.unique(
        np.concatenate([text_offsets, unencoded_positions, unencoded_positions + 1])
    )
    expanded_ids = ids.take(word_indices)
    runs = pa.ListArray.from_arrays(
        expanded_ids.offsets.take(splits), expanded_ids.values
    )
    word_refs = np.where(is_unencoded, np.cumsum(is_unencoded, dtype=np.int32) - 1, -1)[
        word_indices[splits[:-1]]
    ]
    return [
        pa.ListArray.from_arrays(np.searchsorted(splits, text_offsets), values)
        for values in (runs, word_refs)
    ]
