"""Versioned Parquet tables with atomic commits and idempotent batch writes.

Spark writes each commit to a new folder. The commit becomes visible when a small version file is
created, listing the active folders and the last batch committed by each writer. Data and progress
therefore commit together, no data is moved, and readers always see a consistent snapshot.
A table supports one writer at a time: on a version conflict, the writer fails and leaves the table unchanged.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, rank
from pyspark.sql.types import StructType

from marquee.files import Location
from marquee.sinks.journal import BatchMark

# Folders are named ``change=<version>-<attempt>``, so this partition column sorts rows in commit order.
CHANGE_COLUMN = "change"

# This many folders of one generation are compacted into one folder of the next. A table with n commits
# therefore has O(log n) folders, and each row is rewritten O(log n) times.
FOLDERS_PER_COMPACTION = 16

# How long a superseded folder is retained for in-flight readers.
READER_GRACE_SECONDS = 900

_VERSIONS = "_versions"

MergeFunction = Callable[[DataFrame], DataFrame]
Layout = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Version:
    """A table snapshot. Version 0 is the empty table before the first commit."""

    number: int = 0
    folders: Mapping[str, int] = field(default_factory=dict)
    """The active folders, oldest first, each mapped to its compaction generation."""
    marks: Mapping[str, int] = field(default_factory=dict)
    """The last batch ID committed by each writer."""
    notes: Mapping[str, Any] = field(default_factory=dict)
    rows_written: int = 0

    def has(self, mark: BatchMark | None) -> bool:
        """Return whether this version includes the batch."""
        return (
            mark is not None
            and mark.writer in self.marks
            and mark.batch_id <= self.marks[mark.writer]
        )


def upsert_by_key(*keys: str) -> MergeFunction:
    """Return a merge function in which a commit's rows replace all earlier rows with the same key."""

    def merge(rows: DataFrame) -> DataFrame:
        recency_rank = rank().over(
            Window.partitionBy(*keys).orderBy(desc(CHANGE_COLUMN))
        )
        return rows.withColumn("age", recency_rank).filter(col("age") == 1)

    return merge


def aggregate_by_key(
    *keys: str, **aggregates: Callable[[str], Column]
) -> MergeFunction:
    """Return a merge function that aggregates each named column by key, e.g. ``total=F.sum``."""
    return lambda rows: rows.groupBy(*keys).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregates.items())
    )


class VersionedTable:
    """A table supporting full overwrites, and incremental writes whose cost scales with the input, not the table.

    Without ``merge``, added rows are appended. With it, they are upserted using merge-on-read: ``merge``
    resolves rows across commits, so the rows within each commit must already be merged.
    ``layout`` arranges the rows of a folder before they are written, e.g. by sorting them.

    Keyword ``notes`` are metadata saved with a commit and inherited by later versions. A note may be an
    ``Observation`` on the rows being written, in which case its observed metrics are saved.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: MergeFunction | None = None,
        layout: Layout | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.path = path
        self._spark = spark
        self._root = Location.of(spark, path)
        self._versions = self._root / _VERSIONS
        self._schema = schema
        self._types = {
            column.name: column.dataType.simpleString()
            for column in StructType.fromDDL(schema)
        }
        self._merge = merge
        self._layout = layout
        self._partition_by = list(partition_by)
        self._own_folders: dict[str, int] = {}
        self._unused_since: dict[str, float] = {}

    def version(self, version_number: int | None = None) -> Version:
        """Return the given version, or the latest by default."""
        if version_number is None:
            version_number = max(_list_published_versions(self._versions), default=0)
        return _read_version(self._versions, version_number)

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return self.version().number > 0

    def has(self, mark: BatchMark) -> bool:
        """Return whether the batch has already been committed."""
        return self.version().has(mark)

    def read(self, version_number: int | None = None) -> DataFrame:
        """Read a snapshot at the given version, or the latest by default. Later commits do not affect it."""
        return self._read_folders(list(self.version(version_number).folders))

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read the latest rows for the given keys. Other rows are filtered out before the merge."""
        return self._read_folders(list(self.version().folders), keys_df)

    def start_from(self, rows: DataFrame) -> None:
        """Initialize the table with ``rows`` if it does not exist yet."""
        if not self.exists():
            self.replace(rows)

    def replace(
        self, rows: DataFrame, mark: BatchMark | None = None, **notes: Any
    ) -> int | None:
        """Overwrite the table with ``rows``. Return the row count, or None if the batch was already committed."""
        head = self.version()
        if head.has(mark):
            return None
        return self._publish(
            rows, head, list(head.folders), 0, mark, notes
        ).rows_written

    def add(
        self, rows: DataFrame, mark: BatchMark | None = None, **notes: Any
    ) -> int | None:
        """Append or upsert ``rows``. Return the row count, or None if the batch was already committed."""
        head = self.version()
        if head.has(mark):
            return None
        return self._publish(
            rows, self._compacted(head), [], 0, mark, notes
        ).rows_written

    def remove_own_unused_folders(
        self, grace_seconds: float = READER_GRACE_SECONDS
    ) -> None:
        """Delete superseded folders and their version files after the grace period.

        This keeps a long-running writer from filling the disk. Only files written by this instance are deleted.
        """
        for folder, unused_since in list(self._unused_since.items()):
            if time.monotonic() - unused_since >= grace_seconds:
                (self._versions / _version_file(self._own_folders[folder])).delete()
                (self._root / folder).delete()
                del self._own_folders[folder], self._unused_since[folder]

    def _read_folders(
        self, folders: Sequence[str], keys_df: DataFrame | None = None
    ) -> DataFrame:
        if not folders:
            return self._spark.read.schema(self._schema).parquet()
        root = str(self._root)
        reader = self._spark.read.schema(
            f"{self._schema}, {CHANGE_COLUMN} string"
        ).option("basePath", root)
        rows = reader.parquet(*(f"{root}/{folder}" for folder in folders))
        if keys_df is not None:
            rows = rows.join(keys_df, keys_df.columns, "left_semi")
        if self._merge and len(folders) > 1:
            rows = self._merge(rows)
        return rows.select(*self._types)

    def _compacted(self, head: Version) -> Version:
        while True:
            candidates = list(head.folders)[-FOLDERS_PER_COMPACTION:]
            generations = {head.folders[folder] for folder in candidates}
            if len(candidates) < FOLDERS_PER_COMPACTION or len(generations) > 1:
                return head
            head = self._publish(
                self._read_folders(candidates),
                head,
                candidates,
                generations.pop() + 1,
                None,
                {},
            )

    def _publish(
        self,
        rows: DataFrame,
        head: Version,
        superseded: Sequence[str],
        generation: int,
        mark: BatchMark | None,
        notes: Mapping[str, Any],
    ) -> Version:
        version_number = head.number + 1
        folder = _folder_prefix(version_number) + uuid.uuid4().hex[:11]
        rows_written = self._write(rows, self._root / folder)
        retained = {
            name: gen for name, gen in head.folders.items() if name not in superseded
        }
        marks = {**head.marks, mark.writer: mark.batch_id} if mark else head.marks
        notes = {
            name: note.get if isinstance(note, Observation) else note
            for name, note in notes.items()
        }
        version = Version(
            version_number,
            {**retained, folder: generation},
            marks,
            {**head.notes, **notes},
            rows_written,
        )
        self._versions.create_file(
            _version_file(version_number), json.dumps(asdict(version))
        )
        self._own_folders[folder] = version_number
        self._unused_since.update(
            {name: time.monotonic() for name in superseded if name in self._own_folders}
        )
        return version

    def _write(self, rows: DataFrame, folder: Location) -> int:
        rows = rows.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in self._types.items()
            )
        )
        observation = Observation()
        rows = (self._layout(rows) if self._layout else rows).observe(
            observation, expr("count(*) AS rows")
        )
        rows.write.parquet(str(folder), partitionBy=self._partition_by)
        return observation.get["rows"]


def list_expired_paths(spark: SparkSession, path: str, keep_versions: int) -> list[str]:
    """List the data folders and version files not needed by a retained version or an in-progress write."""
    if keep_versions < 1:
        raise ValueError("at least the newest version must be kept")
    root = Location.of(spark, path)
    version_numbers = _list_published_versions(root / _VERSIONS)
    retained = {
        name
        for number in version_numbers[-keep_versions:]
        for name in _read_version(root / _VERSIONS, number).folders
    }
    min_prefix = _folder_prefix(0)
    uncommitted_prefix = _folder_prefix(max(version_numbers, default=0) + 1)
    folders = [
        name
        for name in root.names()
        if min_prefix <= name < uncommitted_prefix and name not in retained
    ]
    version_files = [
        f"{_VERSIONS}/{_version_file(number)}"
        for number in version_numbers[:-keep_versions]
    ]
    return [f"{root}/{name}" for name in version_files + folders]


def _list_published_versions(versions: Location) -> list[int]:
    return [
        int(name.removesuffix(".json"))
        for name in versions.names()
        if name.endswith(".json")
    ]


def _read_version(versions: Location, version_number: int) -> Version:
    return (
        Version(**json.loads((versions / _version_file(version_number)).read_text()))
        if version_number
        else Version()
    )


def _folder_prefix(version_number: int) -> str:
    return f"{CHANGE_COLUMN}={version_number:012d}-"


def _version_file(version_number: int) -> str:
    return f"{version_number:012d}.json"
