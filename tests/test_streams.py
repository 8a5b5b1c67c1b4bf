"""Test that streaming results do not depend on micro-batch boundaries or restart points."""

import os
import threading
from contextlib import suppress
from datetime import UTC, datetime
from itertools import count

import pyarrow.parquet as pq
import pytest
from marquee.session import ROCKSDB_STATE_STORE_CONF, session_settings
from marquee.sinks.journal import BatchMark
from marquee.sinks.versioned import VersionedTable
from marquee.sources.replay import ReplaySource
from marquee.sources.tables import read_table, stream_table
from marquee.streaming import conversions, totals, windows
from marquee.streaming.base import TRIGGER_NO_DELAY, BatchWritingJob
from marquee.streaming.recovery import replay_with_injected_failure
from marquee.workspace import create_scratch_dir
from tests.support.results import assert_query_result
from tests.support.tables import (
    create_arrow_table,
    timestamp_at,
    create_df,
    lines,
    rows,
    write_tables,
)

CLICKS = "movie_id bigint, event_time timestamp, batch_no int"


@pytest.fixture(scope="module", autouse=True)
def like_a_long_run_on_a_cluster(spark):
    """Use the on-disk RocksDB state store and frequent table compaction to simulate a long-running job."""
    with session_settings(
        spark, ROCKSDB_STATE_STORE_CONF
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr("marquee.sinks.versioned.FOLDERS_PER_COMPACTION", 2)
        yield


class FaultInjector:
    """Injects one failure per run into the second batch: before each table's write, then after the last write."""

    def __init__(self):
        self.places = set()
        self._lock = threading.Lock()
        self._run_has_failed = False

    def afflict(self, job):
        self._run_has_failed = False
        for name, table in vars(job).items():
            if isinstance(table, VersionedTable):
                table.add, table.replace = self._guarded(
                    table.add, name
                ), self._guarded(table.replace, name)
        if isinstance(job, BatchWritingJob):
            job.after_batch.append(
                lambda mark: self._fail_once("after the last write", mark)
            )
        return job

    def _guarded(self, write, failure_point):
        def write_with_fault(df, mark=None, **kwargs):
            self._fail_once(failure_point, mark)
            return write(df, mark, **kwargs)

        return write_with_fault

    def _fail_once(self, failure_point, mark):
        with self._lock:
            if (
                mark
                and mark.batch_id == 1
                and failure_point not in self.places
                and not self._run_has_failed
            ):
                self.places.add(failure_point)
                self._run_has_failed = True
                raise OSError(f"outage: {failure_point}")


def test_restart_replays_only_uncommitted_batch(spark, tmp_path, caplog):
    job = totals.IncrementLedgerJob(spark, str(tmp_path))
    assert replay_with_injected_failure(
        job, create_df(spark, CLICKS, [(1, None, batch_no) for batch_no in range(3)])
    ) == [0, 1, 1, 2]
    assert rows(job.result()) == [(0, 1, 1, 1), (1, 1, 1, 2), (2, 1, 1, 3)]
    assert "failed after writing batch 1" in caplog.text


def test_backlog_is_processed_in_size_limited_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("marquee.sources.tables.BATCH_BYTES_PER_CORE", 1)
    for click_id in range(3):
        create_df(spark, "click_stream", [(click_id, 7, None, 0)]).write.parquet(
            f"{tmp_path}/click_stream.parquet", "append"
        )
    job = totals.RunningTotalsJob(spark, str(tmp_path / "job"))
    published = []
    job.after_batch.append(lambda _: published.extend(rows(job.result())))
    job.catch_up(stream_table(spark, str(tmp_path), "click_stream"))
    assert published == [(7, 1, None), (7, 2, None), (7, 3, None)]


def test_closed_window_evicts_state_and_drops_late_clicks(spark, tmp_path):
    clicks = [
        (1, timestamp_at(1), 0),
        (2, timestamp_at(100), 0),
        (1, timestamp_at(2), 1),
        (1, timestamp_at(3), 2),
    ]
    job = windows.ClosedWindowsJob(spark, str(tmp_path))
    replay = ReplaySource(create_df(spark, CLICKS, clicks))
    query = job.start(replay.stream, TRIGGER_NO_DELAY)
    replay.feed(query)
    assert rows(job.result().select("movie_id", "click_count")) == [(1, 2), (1, 2)]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_heavy_hitters_meet_error_bounds_with_more_movies_than_counters(
    spark, tmp_path
):
    hot_movie_counts = {1: 20_000, 2: 620, 3: 470}
    movies = [
        *range(100, 40_100),
        *(
            movie
            for movie, click_count in hot_movie_counts.items()
            for _ in range(click_count)
        ),
    ]
    data_dir = write_tables(
        tmp_path,
        click_stream=[
            (n, movie, timestamp_at(n), n % 3) for n, movie in enumerate(movies)
        ],
    )
    replay = ReplaySource(read_table(spark, data_dir, "click_stream"))
    for num_batches in (2, 1):
        job = totals.HeavyHittersJob(spark, str(tmp_path / "job"))
        replay.feed(job.start(replay.stream, TRIGGER_NO_DELAY), num_batches)
    assert rows(job.result().select("movie_id")) == [(1,), (2,)]
    assert_query_result("approx_hot_movies_stream", job.result().toArrow(), data_dir)


def test_first_batch_has_no_watermark_even_for_pre_epoch_events(spark, tmp_path):
    job = windows.ClosedWindowsJob(spark, str(tmp_path))
    job.replay(
        create_df(
            spark,
            CLICKS,
            [(1, datetime(1969, 7, 20, tzinfo=UTC), 0), (2, timestamp_at(), 0)],
        ),
        flush=True,
    )
    assert rows(job.result().drop("window_end")) == [
        (1, "1969-07-19 23:59:55", 1),
        (1, "1969-07-20 00:00:00", 1),
    ]


def test_files_are_ingested_regardless_of_modification_time(spark, tmp_path):
    job = totals.RunningTotalsJob(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "click_stream.parquet"
    input_dir.mkdir()
    for name, modified_at in (
        ("recent", timestamp_at()),
        ("old", timestamp_at(days=-30)),
    ):
        pq.write_table(
            create_arrow_table("click_stream", [(1, 7, None, 0)]), input_dir / name
        )
        os.utime(input_dir / name, (modified_at.timestamp(), modified_at.timestamp()))
        job.catch_up(stream_table(spark, str(tmp_path), "click_stream"))
    assert rows(job.result()) == [(7, 2, None)]


def test_conversion_is_attributed_to_late_request_despite_failures(spark, tmp_path):
    recos = create_df(
        spark,
        "stored_recos",
        [
            (f"1_{movie}", "1", str(movie), "A", "4", timestamp_at(hours=1))
            for movie in (7, 8)
        ],
    )
    epoch_seconds = int(timestamp_at(hours=30).timestamp())
    rating_lines = [
        f"1,7,4.5,{epoch_seconds}",
        f"1,8,3,{epoch_seconds + 1}",
        f"1,9,3,{epoch_seconds}",
        f"1,7,1,{epoch_seconds - 29 * 3600}",
    ]
    input_batches = [
        (
            [
                (1, "1", timestamp_at(hours=0.5)),
                (2, "1", timestamp_at(hours=6)),
                (3, "01", timestamp_at(hours=29)),
            ],
            [],
        ),
        ([(4, "1", timestamp_at(hours=6))], [*rating_lines, f"1,7,1,{10**17}"]),
        (
            [
                (5, "1", timestamp_at(hours=30, seconds=1)),
                (6, "1", timestamp_at(hours=5)),
            ],
            [],
        ),
    ]
    published = []
    for batch_id, (requests, batch_lines) in enumerate(input_batches):
        batch = conversions.union_input_streams(
            create_df(spark, "reco_requests", requests), lines(spark, *batch_lines)
        )
        injector = FaultInjector()
        for _ in range(4 if batch_id == 1 else 1):
            job = injector.afflict(
                conversions.ConversionsJob(spark, str(tmp_path), recos)
            )
            with suppress(OSError):
                job.write_batch(batch, BatchMark("a", batch_id))
        published.append(rows(job.result()))
    next_day_conversion = (1, 4, 1, 7, 4.5, 86_400_000_000)
    assert published == [
        [],
        [next_day_conversion],
        [next_day_conversion, (2, 5, 1, 8, 3.0, 0)],
    ]
    assert job.matches.version().rows_written == 1
