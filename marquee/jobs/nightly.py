"""Nightly pipeline: load and merge the day's files, retrain the model, and release all tables atomically."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from marquee.jobs import loads, recommend
from marquee.jobs.merges import CatalogTable, RatingsTable, backfill_totals
from marquee.models.factors import ModelStore, ALSSettings
from marquee.models.training import train
from marquee.session import run_concurrently
from marquee.sinks.journal import BatchMark
from marquee.sinks.popularity import TotalsTable
from marquee.sinks.reco_store import RecoStore
from marquee.sinks.versioned import VersionedTable
from marquee.sources.csv_files import CLICKS, MOVIES, RATINGS, read_numbered_lines
from marquee.sources.csv_lines import FILE_ORDER, split_click_lines

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NightlyInputs:
    """Input data for one nightly run."""

    movie_lines: DataFrame
    rating_lines: DataFrame
    click_log: DataFrame
    line_order: Sequence[str] = ("line_id",)
    """Columns that sort catalog lines from oldest to newest."""
    click_delivery: str = "batch_no"
    """Column that identifies a click log batch, so that each batch is counted only once."""

    @classmethod
    def from_files(
        cls, spark: SparkSession, movies_path: str, ratings_path: str, clicks_path: str
    ) -> NightlyInputs:
        """Read the three sets of CSV files, which have headers. File paths must sort in arrival order."""
        sources = (movies_path, MOVIES), (ratings_path, RATINGS), (clicks_path, CLICKS)
        lines = [read_numbered_lines(spark, path, layout) for path, layout in sources]
        return cls(
            lines[0], lines[1], split_click_lines(lines[2]), FILE_ORDER, "file_name"
        )


class SiteTables:
    """A site's tables under one directory, plus a release log that pins a consistent set of their versions."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self.catalog = CatalogTable(spark, f"{folder}/catalog")
        self.ratings = RatingsTable(spark, f"{folder}/ratings")
        self.totals = TotalsTable(spark, f"{folder}/totals")
        self.recos = RecoStore(spark, f"{folder}/recos")
        self.models = ModelStore(spark, f"{folder}/model")
        self.releases = VersionedTable(
            spark, f"{folder}/releases", "run_no bigint, released_at timestamp"
        )
        self._tables = {
            "catalog": self.catalog,
            "ratings": self.ratings,
            "totals": self.totals,
            "recos": self.recos,
            "model": self.models.table,
        }

    def start_from(
        self, movies: DataFrame, ratings: DataFrame, totals: DataFrame, recos: DataFrame
    ) -> None:
        """Bootstrap the site from existing data, skipping tables that are already initialised."""
        bootstrap_steps = [
            lambda: self.catalog.start_from(movies),
            lambda: self.ratings.start_from(ratings),
            lambda: self.totals.start_from(totals),
            lambda: self.recos.start_from(recos),
        ]
        run_concurrently(self._spark, bootstrap_steps)

    def released(self) -> dict[str, DataFrame]:
        """Return each table as of the latest release. Writes from in-progress or failed runs are not visible."""
        versions = self.releases.version().notes.get("versions", {})
        return {
            name: table.read(versions.get(name, 0))
            for name, table in self._tables.items()
        }

    def refresh(
        self, inputs: NightlyInputs, run_no: int, settings: ALSSettings = ALSSettings()
    ) -> None:
        """Run the pipeline for ``run_no``, e.g. 20251020. Run numbers must be strictly increasing.

        Retries are idempotent: every table records the runs it has committed, so calling this again
        after a failure completes the run without applying anything twice.
        """
        marker = BatchMark("nightly", run_no)
        if self.releases.has(marker):
            log.info("run %d, or a later one, is already released", run_no)
            return
        self._take_in(inputs, marker)
        if not self.models.table.has(marker):
            self.models.save(train(self.ratings.read(), settings), marker)
        if not self.recos.has(marker):
            recommend.publish(
                self.recos, self.models.load(), self.catalog.read(), mark=marker
            )
        versions = {
            name: table.version().number for name, table in self._tables.items()
        }
        release = self._spark.range(run_no, run_no + 1, numPartitions=1).toDF("run_no")
        self.releases.add(
            release.withColumn("released_at", current_timestamp()),
            marker,
            versions=versions,
        )
        log.info("run %d released: %s", run_no, versions)

    def _take_in(self, inputs: NightlyInputs, marker: BatchMark) -> None:
        load_dir = f"{self._folder}/loaded"
        steps = [
            lambda: loads.load_movie_lines(inputs.movie_lines, f"{load_dir}/movies"),
            lambda: loads.load_rating_lines(inputs.rating_lines, f"{load_dir}/ratings"),
            lambda: loads.load_click_log(inputs.click_log, f"{load_dir}/clicks"),
            lambda: self.catalog.merge_lines(
                inputs.movie_lines, mark=marker, delivery_order=inputs.line_order
            ),
            lambda: self.ratings.merge_lines(inputs.rating_lines, mark=marker),
            lambda: backfill_totals(
                self.totals, inputs.click_log, inputs.click_delivery
            ),
        ]
        run_concurrently(self._spark, steps)
