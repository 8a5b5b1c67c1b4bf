"""Import user-supplied CSV exports of ratings, titles and clicks, regardless of each file's column layout.

Exports come from databases and spreadsheets, so IDs may be any 64-bit integer and ratings may have an exponent.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit, nullif

from marquee.functions.parsing import parse_finite_number, parse_signed_integer
from marquee.session import run_concurrently
from marquee.sinks.versioned import VersionedTable
from marquee.sources import csv_files, csv_lines
from marquee.sources.tables import SCHEMAS

log = logging.getLogger(__name__)


class RejectionCounts(NamedTuple):
    """Number of malformed or incomplete records rejected per table."""

    ratings: int
    titles: int
    clicks: int


class ImportedTables:
    """The typed ratings, titles and clicks tables of an import, stored under one directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self.ratings = VersionedTable(spark, f"{folder}/ratings", SCHEMAS["ratings"])
        self.titles = VersionedTable(spark, f"{folder}/titles", SCHEMAS["movies"])
        self.clicks = VersionedTable(
            spark, f"{folder}/clicks", "movie_id bigint, event_time timestamp"
        )

    def replace_from(
        self, ratings_path: str, titles_path: str, clicks_path: str
    ) -> RejectionCounts:
        """Overwrite the tables with the complete records from the files, without deduplicating.

        A rating or click file that lacks a required column fails the import before anything is written.
        A title file that lacks a required column or is unreadable is skipped.
        """
        ratings_df = self._ratings(ratings_path)
        titles_df = self._titles(titles_path)
        clicks_df = self._clicks(clicks_path)
        writers = [
            lambda: _overwrite_table(
                self.ratings, ratings_df, "user_id", "movie_id", "rating"
            ),
            lambda: _overwrite_table(self.titles, titles_df, "movie_id", "title"),
            lambda: _overwrite_table(self.clicks, clicks_df, "movie_id"),
        ]
        rejection_counts = RejectionCounts(*run_concurrently(self._spark, writers))
        log.info("rejected %d rating, %d title and %d click records", *rejection_counts)
        return rejection_counts

    def _ratings(self, path: str) -> DataFrame:
        user_id, movie_id, rating, epoch_seconds = (
            col("fields")[index] for index in range(4)
        )
        parsed_cols = (
            parse_signed_integer(user_id),
            parse_signed_integer(movie_id),
            parse_finite_number(rating),
            parse_signed_integer(epoch_seconds),
        )
        return (
            self._records(path, csv_files.RATINGS)
            .select(*parsed_cols)
            .toDF(*csv_lines.RATING_COLUMNS)
        )

    def _titles(self, path: str) -> DataFrame:
        try:
            records_df = self._records(path, csv_files.MOVIES, skip_bad_files=True)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            log.warning("there are no title files at %s", path)
            return self.titles.read(0)
        movie_id, *text_cols = (
            nullif(col("fields")[index], lit("")) for index in range(3)
        )
        return records_df.select(parse_signed_integer(movie_id), *text_cols).toDF(
            *csv_lines.MOVIE_COLUMNS
        )

    def _clicks(self, path: str) -> DataFrame:
        lines_df = csv_files.read_lines(self._spark, path, csv_files.CLICKS)
        return csv_lines.parse_click_log(csv_lines.split_click_lines(lines_df))

    def _records(
        self, path: str, layout: csv_files.Layout, skip_bad_files: bool = False
    ) -> DataFrame:
        return csv_lines.with_fields(
            csv_files.read_lines(self._spark, path, layout, skip_bad_files), layout
        )


def _overwrite_table(table: VersionedTable, df: DataFrame, *required_cols: str) -> int:
    is_complete = expr(" AND ".join(f"{name} IS NOT NULL" for name in required_cols))
    observation = Observation()
    table.replace(
        df.observe(observation, count_if(~is_complete).alias("rejected")).filter(
            is_complete
        ),
        counts=observation,
    )
    return observation.get["rejected"]
