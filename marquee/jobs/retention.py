"""Click archive with tiered retention: raw clicks for recent days, and daily rollups for older ones."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from marquee.analytics.clicks import filter_complete_clicks
from marquee.files import Location
from marquee.functions.times import utc_day
from marquee.sinks import archive
from marquee.sinks.journal import BatchMark
from marquee.sinks.versioned import VersionedTable, aggregate_by_key
from marquee.sources.csv_lines import parse_click_log
from marquee.workspace import create_scratch_dir, scratch_scope

log = logging.getLogger(__name__)

RETENTION_DAYS = 7

_CLICK_SCHEMA = "movie_id bigint, line_id bigint, event_time timestamp"
_DAILY_SCHEMA = "click_day date, movie_id bigint, click_count bigint"
_DAY_PARTITION_PREFIX = "click_day="


class ClickArchive:
    """Writes each batch's recent clicks to new daily partitions, and rolls up its older clicks into daily counts.

    The same commit also rolls up newly expired partitions and records the ones still active. Each batch is
    therefore applied atomically and exactly once, without reading or writing any other day.
    """

    def __init__(
        self, spark: SparkSession, folder: str, days_kept: int = RETENTION_DAYS
    ) -> None:
        if days_kept < 1:
            raise ValueError("at least the newest day must be kept")
        self._spark = spark
        self._days_kept = days_kept
        self._raw = Location.of(spark, f"{folder}/raw")
        self._own_folders: set[str] = set()
        merge = aggregate_by_key("click_day", "movie_id", click_count=F.sum)
        self.daily = VersionedTable(spark, f"{folder}/daily", _DAILY_SCHEMA, merge)

    def take_in(self, click_log: DataFrame, delivery: str = "batch_no") -> None:
        """Ingest batches in ascending ``delivery`` order, skipping already archived batches and malformed lines."""
        clicks = filter_complete_clicks(parse_click_log(click_log)).select(
            delivery, "movie_id", "line_id", "event_time"
        )
        # Parse once, so each batch reads only its own partition. Hash its id, which may be too long for a folder name.
        clicks = clicks.withColumn("folder", xxhash64(delivery))
        with scratch_scope():
            staging_dir = create_scratch_dir(self._spark, "deliveries")
            clicks.write.parquet(staging_dir, "append", "folder")
            clicks = self._spark.read.schema(clicks.schema).parquet(staging_dir)
            latest_days = clicks.groupBy(delivery, "folder").agg(
                F.max(utc_day("event_time"))
            )
            for batch_id, folder, latest_day in sorted(latest_days.collect()):
                batch = clicks.filter(
                    (col("folder") == folder) & (col(delivery) == batch_id)
                ).drop("folder", delivery)
                self._take_delivery(
                    batch, latest_day, BatchMark(f"delivery {batch_id}", 0)
                )

    def read(self) -> DataFrame:
        """Return a snapshot of both tiers: ``raw`` (one row per click) and ``daily`` (one row per day and movie)."""
        version = self.daily.version()
        raw_columns = {
            "tier": lit("raw"),
            "click_day": utc_day("event_time"),
            "click_count": lit(1),
        }
        raw = self._clicks_in(version.notes.get("raw_folders", [])).withColumns(
            raw_columns
        )
        daily = self.daily.read(version.number).withColumn("tier", lit("daily"))
        combined = raw.unionByName(daily, allowMissingColumns=True)
        return combined.select(
            "tier", "click_day", "movie_id", "line_id", "event_time", "click_count"
        )

    def unused_paths(self) -> list[str]:
        """Return the raw partition paths from earlier runs that are no longer referenced. Call only between runs."""
        active = set(self.daily.version().notes.get("raw_folders", []))
        folders = (
            f"{write_id}/{day}"
            for write_id in self._raw.names()
            for day in (self._raw / write_id).names()
        )
        return [
            str(self._raw / folder)
            for folder in folders
            if _DAY_PARTITION_PREFIX in folder and folder not in active
        ]

    def _take_delivery(
        self, clicks: DataFrame, latest_day: date, marker: BatchMark
    ) -> None:
        version = self.daily.version()
        if version.has(marker):
            log.info("%s is in the archive already", marker.writer)
            return
        # The cutoff never moves back: a day stays rolled up even if a later run uses a longer retention period.
        cutoff_ordinal = max(
            latest_day.toordinal() - self._days_kept + 1,
            version.notes.get("first_kept_day", 1),
        )
        is_recent = utc_day("event_time") >= date.fromordinal(cutoff_ordinal)
        raw_folders = version.notes.get("raw_folders", []) + self._write_raw(
            clicks.filter(is_recent)
        )
        expired = {
            folder
            for folder in raw_folders
            if _parse_partition_date(folder).toordinal() < cutoff_ordinal
        }

        old_clicks = clicks.filter(~is_recent).union(self._clicks_in(expired))
        counts = (
            old_clicks.groupBy(utc_day("event_time"), "movie_id")
            .count()
            .toDF("click_day", "movie_id", "click_count")
        )
        self.daily.add(
            counts,
            marker,
            first_kept_day=cutoff_ordinal,
            raw_folders=sorted(set(raw_folders) - expired),
        )
        for folder in expired & self._own_folders:
            (self._raw / folder).delete()

    def _write_raw(self, clicks: DataFrame) -> list[str]:
        write_id = uuid.uuid4().hex
        by_day = clicks.withColumn("click_day", utc_day("event_time")).hint(
            "rebalance", "click_day"
        )
        metrics = archive.append(
            by_day, str(self._raw / write_id), ["click_day"], clicks=count("*")
        )
        folders = [
            f"{write_id}/{day}"
            for day in (self._raw / write_id).names()
            if day.startswith(_DAY_PARTITION_PREFIX)
        ]
        log.info(
            "%d clicks of %d recent days archived", metrics["clicks"], len(folders)
        )
        self._own_folders.update(folders)
        return folders

    def _clicks_in(self, folders: Iterable[str]) -> DataFrame:
        return self._spark.read.schema(_CLICK_SCHEMA).parquet(
            *(str(self._raw / folder) for folder in folders)
        )


def _parse_partition_date(folder: str) -> date:
    return date.fromisoformat(folder.rpartition(_DAY_PARTITION_PREFIX)[2])
