"""Load raw lines into typed tables and quarantine those that fail to parse.

Each load parses its lines once and writes plain Parquet, partitioned by status: ``status=ok`` is the typed
table, and the other partitions hold quarantined lines with their raw text. Loads are idempotent: lines are
keyed by ``line_id`` and, if present, ``file_name``, and previously loaded lines are skipped.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull, when

from marquee.functions.times import utc_day
from marquee.sinks import archive
from marquee.sources.csv_lines import (
    STATUS_OK,
    filter_valid_lines,
    parse_click_log,
    parse_movie_lines,
    parse_rating_lines,
)

log = logging.getLogger(__name__)


class LoadResult(NamedTuple):
    """The contents of a load's output directory."""

    lines: DataFrame
    """All lines, with their ``status``."""
    raw_text: Sequence[str]
    """Names of the raw text columns, which are populated only for quarantined lines."""

    @property
    def typed(self) -> DataFrame:
        """The parsed values of the valid lines."""
        return filter_valid_lines(self.lines).drop("status", *self.raw_text)

    @property
    def quarantine(self) -> DataFrame:
        """The invalid lines, with their raw text."""
        return self.lines.filter(col("status") != STATUS_OK)


def load_movie_lines(lines: DataFrame, folder: str) -> LoadResult:
    """Load catalogue lines."""
    return _write_parsed_lines(parse_movie_lines(lines), folder, raw_text=["raw_line"])


def load_rating_lines(lines: DataFrame, folder: str) -> LoadResult:
    """Load rating lines. Incomplete lines are quarantined with any values that parsed successfully."""
    return _write_parsed_lines(parse_rating_lines(lines), folder, raw_text=["raw_line"])


def load_click_log(click_log: DataFrame, folder: str) -> LoadResult:
    """Load a click log, partitioned by UTC day. Late-arriving lines are appended to their day's partition."""
    status = (
        when(isnull("movie_id"), "bad_id")
        .when(isnull("event_time"), "bad_time")
        .otherwise(STATUS_OK)
    )
    click_day = when(status == STATUS_OK, utc_day("event_time"))
    parsed_df = parse_click_log(click_log).withColumns(
        {"status": status, "click_day": click_day}
    )
    return _write_parsed_lines(
        parsed_df,
        folder,
        raw_text=["movie_str", "time_str"],
        partition_by=["click_day"],
    )


def _write_parsed_lines(
    parsed_df: DataFrame,
    folder: str,
    raw_text: Sequence[str],
    partition_by: Sequence[str] = (),
) -> LoadResult:
    key_cols = [name for name in ("file_name", "line_id") if name in parsed_df.columns]
    is_valid = col("status") == STATUS_OK
    lines_df = parsed_df.withColumns(
        {name: when(~is_valid, col(name)) for name in raw_text}
    )
    new_df = archive.filter_new_rows(folder, lines_df, key_cols, partition_by)
    if partition_by:
        # Unlike repartition, rebalance splits a partition that is too large for one task.
        new_df = new_df.hint("rebalance", "status", *partition_by)
    counts = archive.append(
        new_df,
        folder,
        ["status", *partition_by],
        good=count_if(is_valid),
        bad=count_if(~is_valid),
    )
    log.info(
        "%s: %d lines loaded, %d quarantined", folder, counts["good"], counts["bad"]
    )
    return LoadResult(
        parsed_df.sparkSession.read.schema(lines_df.schema).parquet(folder), raw_text
    )
