"""A journal with one small record per batch or run, used to log progress and decisions."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from marquee.files import Location

# File systems limit the number of entries per directory, and a stream adds thousands of records a day.
_RECORDS_PER_FOLDER = 10_000


class BatchMark(NamedTuple):
    """Identifies a batch. Batch IDs increase monotonically for each writer."""

    writer: str
    batch_id: int


class Journal:
    """Stores one JSON file per batch. Writing a record does not trigger a Spark job."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._folder = Location.of(spark, path)
        self._schema = f"batch_id bigint, {schema}"

    def has(self, mark: BatchMark) -> bool:
        """Return whether a record exists for the batch."""
        return (self._folder_of(mark) / _file_name(mark)).exists()

    def record(self, mark: BatchMark, values: Mapping[str, Any]) -> None:
        """Write the batch's record. A retried batch keeps its original record."""
        if not self.has(mark):
            self._folder_of(mark).create_file(
                _file_name(mark), json.dumps({"batch_id": mark.batch_id, **values})
            )

    def read(self) -> DataFrame:
        """Return all records, each with its ``batch_id``."""
        if not self._folder.exists():
            return self._spark.createDataFrame([], self._schema)
        return self._spark.read.schema(self._schema).json(
            str(self._folder), recursiveFileLookup=True
        )

    def _folder_of(self, mark: BatchMark) -> Location:
        return self._folder / f"{mark.writer}-{mark.batch_id // _RECORDS_PER_FOLDER}"


def _file_name(mark: BatchMark) -> str:
    return f"{mark.batch_id:012d}.json"
