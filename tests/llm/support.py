"""Test helpers: synthetic text, edge-case data and reference implementations of the operators."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marquee.llm.tables import SCHEMAS
from marquee.operators.joins import MAX_BROADCAST_BYTES_KEY
from tests.support.tables import create_df

DOCS_SCHEMA = "doc_id bigint, text string"
NO_BROADCAST_CONF = {
    MAX_BROADCAST_BYTES_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row_key",
    "_row_key",
    "Removed",
    "count",
    "score",
    "kept",
    "n_words",
    "label",
    "block",
    "key",
    "a.b",
)

_ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def generate_text(
    seed: object, num_words: int, alphabet: str = "abcdefghijkmnopqrstuvwyz"
) -> str:
    """Generate ``num_words`` random words that are distinct with high probability."""
    rng = Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(4, 7))) for _ in range(num_words)
    )


def create_df_with_conflicting_columns(
    spark: SparkSession, schema: str, records: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame coalesced to two partitions, with ``CONFLICTING_COLUMNS`` added."""
    return (
        create_df(spark, schema, records)
        .coalesce(2)
        .withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(_ASCII_LOWER))


def build_shingles(tokens: Sequence[str]) -> set[tuple[str, ...]]:
    return {
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    } - {()}


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        previous_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    previous_row[j + 1] + 1,
                    row[j] + 1,
                    previous_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def run_corpus_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with the corpus tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()
