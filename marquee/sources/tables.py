"""Schemas and readers for the movie site's Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "movies": "movie_id bigint, title string, category string",
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at bigint",
    "click_stream": "click_id bigint, movie_id bigint, event_time timestamp, batch_no int",
    "click_log": "line_id bigint, movie_str string, time_str string, batch_no int",
    "movie_lines": "line_id bigint, file_name string, raw_line string",
    "rating_lines": "line_id bigint, file_name string, raw_line string",
    "stored_totals": "movie_id bigint, total_click bigint, update_time timestamp",
    "stored_recos": (
        "row_key string, user_id string, movie_id string, movie_title string, predict_rating string, "
        "written_at timestamp"
    ),
    "reco_requests": "request_id bigint, user_id string, requested_at timestamp",
}

# Approximate input size per core for each micro-batch when processing a backlog.
BATCH_BYTES_PER_CORE = 128 << 20

_MAX_FILE_AGE = "3650000d"


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the tables in ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, table_name), table_name)


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several of the tables in ``data_dir``."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table in place as a file stream."""
    # A file stream rejects the path of a single file but accepts a glob that matches one.
    return stream_parquet(spark, f"{data_dir}/{{{table_name}.parquet}}", table_name)


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet files using the schema of ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def stream_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Stream Parquet files from ``path`` using the schema of ``table_name``."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .options(**file_stream_options(spark))
        .parquet(path)
    )


def file_stream_options(spark: SparkSession) -> dict[str, int | str]:
    """Return options that scale the maximum batch size to the cluster and lift Spark's one-week file age limit."""
    return {
        "maxBytesPerTrigger": BATCH_BYTES_PER_CORE
        * spark.sparkContext.defaultParallelism,
        "maxFileAge": _MAX_FILE_AGE,
    }
