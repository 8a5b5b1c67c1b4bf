"""Helpers for running Python over Arrow batches, with memory usage independent of partition and group size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marquee.llm.frames import get_shuffle_partitions

Record = dict[str, Any]

BLOCK_BYTES = 4 << 20
_RECORDS_PER_BATCH = 1_000


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence[Any]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to blocks of whole rows with about ``block_bytes`` of ``text``; it returns the output columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_ids = (
                np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // block_bytes
            )
            for start, end in pairwise([*find_run_starts(block_ids), batch.num_rows]):
                yield pa.record_batch(
                    list(func(batch.slice(start, end - start))), schema=arrow_schema
                )
            # Otherwise Arrow holds its peak allocation for the life of the worker, which later stages reuse.
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    func: Callable[[Iterator[Record]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each group's records, sorted by ``order_by``, through ``func``, which yields the output rows.

    Unlike ``applyInPandas``, this never loads a whole group into memory and has no per-group overhead.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            row
            for _, group in groupby(_records(batches), itemgetter(*keys))
            for row in func(group)
        )
        while chunk := list(islice(results, _RECORDS_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    # An explicit partition count stops AQE from coalescing by byte size, which is a poor proxy for compute cost here.
    partitioned = df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    return partitioned.sortWithinPartitions(*keys, *order_by).mapInArrow(
        process_partition, schema
    )


def collect_compressed(df: DataFrame) -> list[bytes]:
    """Compress a DataFrame of bounded size on the executors, and collect it for broadcasting.

    Call :func:`decompress_tables` on the result only inside tasks.
    """

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(
                sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
            ) as writer:
                writer.write(batch)
            yield pa.record_batch({"packed": [sink.getvalue().to_pybytes()]})

    return [
        bytes(payload)
        for (payload,) in df.mapInArrow(compress_batches, "packed binary").collect()
    ]


def decompress_tables(payloads: Iterable[bytes], schema: pa.Schema) -> list[pa.Table]:
    """Decompress the output of :func:`collect_compressed` into Arrow tables with the given schema."""
    return [pa.ipc.open_stream(payload).read_all().cast(schema) for payload in payloads]


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets: the start of each list, followed by the end of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
    for batch in batches:
        for start in range(0, batch.num_rows, _RECORDS_PER_BATCH):
            yield from batch.slice(start, _RECORDS_PER_BATCH).to_pylist()
