"""Shared CLI options and the helpers that apply them."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from marquee.streaming.base import (
    TRIGGER_EVERY_FIVE_SECONDS,
    TRIGGER_AVAILABLE_NOW,
    StreamJob,
)

Command = Callable[[SparkSession, Namespace], None]
AddCommand = Callable[[str, Command], ArgumentParser]

INPUT_HELP = "headered CSV files, Parquet files, or a table kept by 'merge'"


def add_stream_options(parser: ArgumentParser) -> ArgumentParser:
    """Add the options used by :func:`run_stream`."""
    parser.add_argument("input", help="the folder in which files arrive")
    parser.add_argument(
        "folder", help="the job's own folder, for its progress and its tables"
    )
    parser.add_argument(
        "--every",
        default=TRIGGER_EVERY_FIVE_SECONDS["processingTime"],
        help="time between batches",
    )
    parser.add_argument(
        "--catch-up", action="store_true", help="process what has arrived, then stop"
    )
    return parser


def run_stream(job: StreamJob, stream_df: DataFrame, options: Namespace) -> None:
    """Run a streaming job until it is stopped or, with ``--catch-up``, has processed all available input."""
    job.start(
        stream_df,
        (
            TRIGGER_AVAILABLE_NOW
            if options.catch_up
            else {"processingTime": options.every}
        ),
    ).awaitTermination()


def add_output_options(parser: ArgumentParser) -> ArgumentParser:
    """Add the options used by :func:`output_result`."""
    parser.add_argument(
        "--output",
        help="write all rows to this new Parquet folder instead of printing some",
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=100,
        help="how many rows to print (default: %(default)s)",
    )
    return parser


def output_result(df: DataFrame, options: Namespace) -> None:
    """Write the full result to Parquet, or print its first rows as JSON lines and warn if truncated."""
    if options.output:
        df.write.parquet(options.output)
        return
    json_rows = (
        df.limit(options.rows + 1)
        .select(to_json(struct("*"), {"ignoreNullFields": "false"}))
        .collect()
    )
    for (line,) in json_rows[: options.rows]:
        print(line)
    if len(json_rows) > options.rows:
        print(
            f"Only the first {options.rows} rows are shown; raise --rows, or use --output for all.",
            file=sys.stderr,
        )
