"""Replay an archived table into a streaming job, preserving its original batch boundaries."""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from marquee.files import Location
from marquee.session import COMPACT_TIMESTAMP_CONF, get_unset_defaults, session_settings
from marquee.workspace import create_scratch_dir

_FOLDER_PREFIX = "delivery="

# Keep files small enough that a single batch can use every core in the cluster.
_FILES_PER_CORE = 8
_MIN_ROWS_PER_FILE = 20_000


class ReplaySource:
    """A file stream that yields one micro-batch per value of an integer column, in ascending order.

    The executors stage the table once, without a shuffle, as one partition folder per batch. Each folder is
    then renamed into the watched input directory, so all of a batch's files appear atomically.
    """

    def __init__(self, table: DataFrame, batch_column: str = "batch_no") -> None:
        spark = table.sparkSession
        root = Location.of(spark, create_scratch_dir(spark, "replay"))
        self._table = table
        self._waiting = root / "waiting"
        self._inbox = root / "inbox"
        self._inbox.make_folder()
        rows_per_file = table.count() // (
            _FILES_PER_CORE * spark.sparkContext.defaultParallelism
        )
        writer = table.withColumn("delivery", col(batch_column)).write.partitionBy(
            "delivery"
        )
        with session_settings(spark, get_unset_defaults(spark, COMPACT_TIMESTAMP_CONF)):
            writer.option(
                "maxRecordsPerFile", max(rows_per_file, _MIN_ROWS_PER_FILE)
            ).parquet(str(self._waiting))
        folders = [
            name for name in self._waiting.names() if name.startswith(_FOLDER_PREFIX)
        ]
        self._pending = deque(
            sorted(int(name.removeprefix(_FOLDER_PREFIX)) for name in folders)
        )
        self.delivery_count = len(self._pending)
        self.stream = spark.readStream.schema(table.schema).parquet(f"{self._inbox}/*")

    def feed(
        self, query: StreamingQuery, num_batches: int | None = None, flush: bool = False
    ) -> None:
        """Feed ``query`` the next ``num_batches`` batches (all by default), one at a time, then stop it.

        With ``flush``, an empty batch is sent last so that the final watermark closes its windows.
        Query failures propagate, and feeding a restarted query resumes from the same point.
        """
        try:
            query.processAllAvailable()
            for _ in range(len(self._pending) if num_batches is None else num_batches):
                batch_no = self._pending.popleft()
                self._deliver(
                    self._waiting / f"{_FOLDER_PREFIX}{batch_no}", str(batch_no), query
                )
            if flush:
                flush_folder = self._waiting / "end"
                self._table.filter(lit(False)).write.parquet(str(flush_folder))
                self._deliver(flush_folder, "end", query)
        finally:
            query.stop()

    def _deliver(self, folder: Location, name: str, query: StreamingQuery) -> None:
        folder.move_to(self._inbox / name)
        query.processAllAvailable()
