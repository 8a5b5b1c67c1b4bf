"""Fault injection for worst-case recovery: a failure after a batch is written but before its checkpoint commit."""

from __future__ import annotations

import logging

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from marquee.sinks.journal import BatchMark
from marquee.sources.replay import ReplaySource
from marquee.streaming.base import TRIGGER_NO_DELAY, BatchWritingJob

log = logging.getLogger(__name__)


class DrillFailure(RuntimeError):
    """Raised deliberately to test recovery."""


def replay_with_injected_failure(
    job: BatchWritingJob, table: DataFrame, failing_batch: int | None = None
) -> list[int]:
    """Replay ``table``, fail the job once at ``failing_batch`` (the middle batch by default) and restart it.

    Return the batch IDs in write order; the failed batch appears twice.
    """
    source = ReplaySource(table)
    target_batch_id = (
        source.delivery_count // 2 if failing_batch is None else failing_batch
    )
    written_batch_ids: list[int] = []

    def fail_once(mark: BatchMark) -> None:
        written_batch_ids.append(mark.batch_id)
        if (
            mark.batch_id == target_batch_id
            and written_batch_ids.count(target_batch_id) == 1
        ):
            raise DrillFailure(f"batch {target_batch_id} is written but not recorded")

    job.after_batch.append(fail_once)
    try:
        source.feed(job.start(source.stream, TRIGGER_NO_DELAY))
    except StreamingQueryException as exc:
        if DrillFailure.__name__ not in str(exc):
            raise
        log.warning(
            "the run failed after writing batch %d; restarting from its checkpoint",
            target_batch_id,
        )
        source.feed(job.start(source.stream, TRIGGER_NO_DELAY))
    finally:
        job.after_batch.remove(fail_once)
    return written_batch_ids
