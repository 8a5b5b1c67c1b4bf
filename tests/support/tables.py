"""Helpers for building small test tables and comparing query results."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marquee.sources.tables import SCHEMAS

BASE_TIME = datetime(2025, 10, 13, tzinfo=UTC)


def timestamp_at(seconds: float = 0, hours: float = 0, days: float = 0) -> datetime:
    """Return the timestamp at the given offset from ``BASE_TIME``."""
    return BASE_TIME + timedelta(days=days, hours=hours, seconds=seconds)


def create_arrow_table(schema: str, records: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from records. ``schema`` is a table name in ``SCHEMAS`` or a DDL string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in records],
        arrow_schema,
    )


def create_df(
    spark: SparkSession, schema: str, records: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, records))


def lines(spark: SparkSession, *texts: str | None, first_id: int = 1) -> DataFrame:
    """Build a DataFrame of raw lines from a single source file."""
    return create_df(
        spark,
        "movie_lines",
        [(line_id, "a.csv", text) for line_id, text in enumerate(texts, first_id)],
    )


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    for name, records in tables.items():
        pq.write_table(create_arrow_table(name, records), folder / f"{name}.parquet")
    return str(folder)


def sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if (path := Path(data_dir) / f"{name}.parquet").exists():
                connection.read_parquet(str(path)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def sql_to_pandas(data_dir: str, statement: str) -> pd.DataFrame:
    """Run ``sql`` and convert to pandas. Integer columns must not contain nulls, which force a lossy cast to float."""
    return sql(data_dir, statement).to_pandas()


def write_csv_files(folder: Path, **files: str) -> str:
    """Write CSV files in the source format: UTF-8 with a BOM and CRLF line endings."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (folder / f"{name}.csv").write_text(text, encoding="utf-8-sig", newline="\r\n")
    return str(folder)


def get_executed_plan(df: DataFrame) -> str:
    """Collect ``df`` and return the final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows output by the Parquet scans of an already collected DataFrame."""

    def sum_scan_rows(node) -> int:
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_scan_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples, sorted with nulls first. Timestamps are in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    utc_type = pa.timestamp("us", "UTC")
    columns = (
        column.cast(utc_type) if pa.types.is_timestamp(column.type) else column
        for column in table
    )
    records = zip(*(column.to_pylist() for column in columns), strict=True)
    return sorted(
        records,
        key=lambda row: [(value is not None, _to_sort_key(value)) for value in row],
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that the rows are equal as multisets, tolerating float differences caused by summation order."""
    actual_rows = rows(actual)
    expected_rows = rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        if actual_row != expected_row:
            approx_row = tuple(
                pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
                for value in expected_row
            )
            assert actual_row == approx_row, f"{actual_row} is not {expected_row}"


def _to_sort_key(value):
    return round(value, 6) if isinstance(value, float) else value
