"""Exploratory analysis of catalogue files."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from marquee.analytics.catalog import FEATURED_CATEGORY, category_counts
from marquee.sources.csv_files import MOVIES, read_numbered_lines
from marquee.sources.csv_lines import (
    FILE_ORDER,
    MOVIE_COLUMNS,
    filter_valid_lines,
    parse_movie_lines,
)

log = logging.getLogger(__name__)

CATALOG_VIEW = "catalog"
PREVIEW_ROWS = 10


class ExplorationResult(NamedTuple):
    """The schema and lazily evaluated summaries. ``preview`` and ``members`` identify each movie's source line."""

    schema: str
    preview: DataFrame
    counts: DataFrame
    members: DataFrame

    def show(self, max_rows: int = 100) -> None:
        """Print the schema, the preview, and up to ``max_rows`` each of counts and members, noting any truncation."""
        print(self.schema)
        self.preview.select(*MOVIE_COLUMNS).show(truncate=False)
        self.counts.orderBy(desc("movie_count"), "category").show(
            max_rows, truncate=False
        )
        self.members.select("movie_id", "title").orderBy("movie_id").show(
            max_rows, truncate=False
        )


def explore_files(
    spark: SparkSession, path: str, category: str = FEATURED_CATEGORY
) -> ExplorationResult:
    """Explore the catalogue CSV files (with header rows) at ``path``."""
    return explore_lines(read_numbered_lines(spark, path, MOVIES), category, FILE_ORDER)


def explore_lines(
    lines_df: DataFrame,
    category: str = FEATURED_CATEGORY,
    order_cols: Sequence[str] = ("line_id",),
    view_name: str = CATALOG_VIEW,
) -> ExplorationResult:
    """Register valid rows as a temp view and return their schema, preview, counts and movies in ``category``."""
    valid_df = filter_valid_lines(parse_movie_lines(lines_df)).select(
        *order_cols, *MOVIE_COLUMNS
    )
    movies_df = valid_df.select(*MOVIE_COLUMNS)
    movies_df.createOrReplaceTempView(view_name)
    log.info(
        "catalogue available to SQL as %s: %s",
        view_name,
        movies_df.schema.simpleString(),
    )
    preview_df = valid_df.orderBy(*order_cols).limit(PREVIEW_ROWS)
    category_df = valid_df.filter(col("category") == category)
    return ExplorationResult(
        movies_df.schema.treeString(),
        preview_df,
        category_counts(movies_df),
        category_df,
    )
