"""Base classes for streaming jobs, providing a checkpoint and output folder and exactly-once writes.

Jobs never catch write failures. The error terminates the query before the batch is committed to the
checkpoint, so a restart from the same folder retries that batch.
"""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from types import MappingProxyType
from typing import Any, ClassVar, Self, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marquee.files import Location
from marquee.session import (
    COMPACT_TIMESTAMP_CONF,
    ROCKSDB_STATE_STORE_CONF,
    is_local_mode,
    get_unset_defaults,
    session_settings,
)
from marquee.sinks.journal import BatchMark
from marquee.sinks.versioned import Layout, MergeFunction, VersionedTable, upsert_by_key
from marquee.sources.replay import ReplaySource
from marquee.workspace import scratch_scope

Trigger = Mapping[str, Any]
Table = TypeVar("Table", bound=VersionedTable)

TRIGGER_EVERY_FIVE_SECONDS: Trigger = MappingProxyType({"processingTime": "5 seconds"})
TRIGGER_NO_DELAY: Trigger = MappingProxyType({"processingTime": "0 seconds"})
TRIGGER_AVAILABLE_NOW: Trigger = MappingProxyType({"availableNow": True})

# On a local disk a plain rename is atomic; the default manager spawns several processes for each checkpoint file.
_CHECKPOINT_FILE_MANAGER_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}

# A query copies the session config on startup, so jobs that share a session must start one at a time.
_start_lock = threading.Lock()


class StreamJob(ABC):
    """A streaming query together with the folder that holds its checkpoint and its tables."""

    output_mode: ClassVar[str] = "append"
    settings: ClassVar[Mapping[str, str]] = {}
    """Session settings that the job's results depend on."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def plan(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream before it is written to the sink."""
        return stream

    @abstractmethod
    def attach_sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the output sink on ``writer``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far. The job does not need to be running."""

    def start(
        self, stream: DataFrame, trigger: Trigger = TRIGGER_EVERY_FIVE_SECONDS
    ) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint."""
        writer = (
            self._streaming_plan(stream)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        writer = self.attach_sink(writer).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        with _start_lock:
            defaults = get_unset_defaults(
                self.spark, {**COMPACT_TIMESTAMP_CONF, **self._state_settings()}
            )
            with session_settings(self.spark, {**defaults, **self.settings}):
                return writer.start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all currently available data, then stop."""
        self.start(stream, TRIGGER_AVAILABLE_NOW).awaitTermination()

    def replay(
        self, table: DataFrame, batch_column: str = "batch_no", flush: bool = False
    ) -> None:
        """Replay an archived table, one micro-batch per value of ``batch_column``, then stop."""
        source = ReplaySource(table, batch_column)
        source.feed(self.start(source.stream, TRIGGER_NO_DELAY), flush=flush)

    def _streaming_plan(self, stream: DataFrame) -> DataFrame:
        return self.plan(stream)

    def _state_settings(self) -> Mapping[str, str]:
        """Return state settings. Spark fixes the state store provider and partition count at a query's first start."""
        if not is_local_mode(self.spark):
            return ROCKSDB_STATE_STORE_CONF
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(
                self.spark.sparkContext.defaultParallelism
            )
        }
        is_on_local_disk = str(Location.of(self.spark, self.folder)).startswith("file:")
        return (
            {**shuffle_conf, **_CHECKPOINT_FILE_MANAGER_CONF}
            if is_on_local_disk
            else shuffle_conf
        )


class BatchWritingJob(StreamJob):
    """Passes each micro-batch to :meth:`write_batch` with a marker that lets tables detect retries."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.after_batch: list[Callable[[BatchMark], None]] = []
        """Callbacks run after a batch is written, before Spark commits it to the checkpoint."""
        self._read_batch: Callable[[DataFrame], DataFrame] | None = None

    def reading(self, read_batch: Callable[[DataFrame], DataFrame]) -> Self:
        """Build the job's input from each micro-batch with ``read_batch``, e.g. when columns depend on file headers.

        The plan is then also applied per batch, so it must be stateless.
        """
        self._read_batch = read_batch
        return self

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, mark: BatchMark) -> None:
        """Write one micro-batch. It may be retried with the same marker. Its scratch tables are deleted afterwards."""

    def attach_sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.foreachBatch(self._write_marked)

    def table(
        self,
        name: str,
        schema: str,
        merge: MergeFunction | None = None,
        layout: Layout | None = None,
    ) -> VersionedTable:
        """Return a versioned table in the job's folder, registered for cleanup."""
        return self.maintained(
            VersionedTable(self.spark, f"{self.folder}/{name}", schema, merge, layout)
        )

    def maintained(self, table: Table) -> Table:
        """Register a callback that cleans up this job's superseded writes to ``table`` after each batch."""
        self.after_batch.append(lambda _: table.remove_own_unused_folders())
        return table

    def _streaming_plan(self, stream: DataFrame) -> DataFrame:
        return stream if self._read_batch else self.plan(stream)

    def _write_marked(self, batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so it survives restarts and changes when batch IDs reset.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        mark = BatchMark(query_id or type(self).__name__, batch_id)
        with scratch_scope():
            self.write_batch(
                self.plan(self._read_batch(batch_df)) if self._read_batch else batch_df,
                mark,
            )
        for listener in self.after_batch:
            listener(mark)


class AggregatingJob(BatchWritingJob):
    """Runs a stateful aggregation and upserts the rows updated by each batch."""

    output_mode = "update"
    schema: ClassVar[str]
    keys: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.output = self.table("output", self.schema, upsert_by_key(*self.keys))

    def write_batch(self, batch_df: DataFrame, mark: BatchMark) -> None:
        if self.output.add(batch_df, mark) is None:
            # The output was written before a restart, but Spark only commits state once the batch is consumed.
            batch_df.write.format("noop").mode("append").save()

    def result(self) -> DataFrame:
        return self.output.read()


def delivery_number(stream: DataFrame) -> Column:
    """Return the stream's ``batch_no`` column, or a null column if the source has none."""
    return (
        col("batch_no") if "batch_no" in stream.columns else lit(None).cast("int")
    ).alias("batch_no")
