"""Test that table writes are atomic and each batch is committed exactly once."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from marquee import workspace
from marquee.analytics.clicks import WINDOW_COUNT_SCHEMA
from marquee.files import Location
from marquee.sinks import versioned
from marquee.sinks.journal import BatchMark, Journal
from marquee.sinks.versioned import VersionedTable, aggregate_by_key, upsert_by_key
from tests.support.tables import timestamp_at, create_df, rows

COUNTS_SCHEMA = "movie_id bigint, click_count bigint"
SUM_CLICKS_BY_MOVIE = aggregate_by_key("movie_id", click_count=F.sum)


@pytest.fixture
def counts(spark):
    return lambda *records: create_df(spark, COUNTS_SCHEMA, records)


def test_location_lists_names_with_special_characters(spark, tmp_path):
    directory = Location.of(spark, str(tmp_path / "odd, {name} 电影"))
    assert directory.names() == []
    for name in ("b, c", "a}"):
        directory.create_file(name, "电影")
    assert directory.names() == ["a}", "b, c"]
    assert (directory / "a}").read_text() == "电影"


def test_batch_writes_are_idempotent_per_writer(spark, tmp_path, counts):
    markers = [
        BatchMark("a", 0),
        BatchMark("a", 1),
        BatchMark("a", 1),
        BatchMark("a", 0),
        BatchMark("b", 0),
    ]
    rows_written = [
        VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA, SUM_CLICKS_BY_MOVIE).add(
            counts((1, 5)), marker
        )
        for marker in markers
    ]
    assert rows_written == [1, 1, None, None, 1]
    assert rows(
        VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA, SUM_CLICKS_BY_MOVIE).read()
    ) == [(1, 15)]


def test_failed_write_leaves_table_unchanged_and_can_be_retried(
    spark, tmp_path, counts
):
    table = VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA)
    marker = BatchMark("a", 0)
    table.start_from(counts((1, 5)))
    snapshot_df = table.read()
    failing_df = spark.range(0, 8, numPartitions=8).selectExpr(
        "id AS movie_id", "1 DIV (id - 7) AS click_count"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(failing_df, marker)
    assert rows(table.read()) == [(1, 5)]
    assert table.replace(counts((2, 6)), marker) == 1
    assert (rows(snapshot_df), rows(table.read())) == ([(1, 5)], [(2, 6)])


def test_conflicting_write_fails_without_changing_table(spark, tmp_path, counts):
    def commit_concurrent_write(df):
        VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA).add(counts((1, 1)))
        return df

    table = VersionedTable(
        spark, str(tmp_path), COUNTS_SCHEMA, layout=commit_concurrent_write
    )
    with pytest.raises(FileExistsError):
        table.add(counts((2, 2)))
    assert rows(table.read()) == [(1, 1)]


@pytest.mark.parametrize(
    ("merge", "expected"),
    [
        (None, [(0, 0), (0, 2), (0, 4), (1, 1), (1, 3)]),
        (SUM_CLICKS_BY_MOVIE, [(0, 6), (1, 4)]),
        (upsert_by_key("movie_id"), [(0, 4), (1, 3)]),
    ],
)
def test_compaction_preserves_contents(
    spark, tmp_path, monkeypatch, counts, merge, expected
):
    monkeypatch.setattr(versioned, "FOLDERS_PER_COMPACTION", 2)
    table = VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA, merge)
    for batch_id in range(5):
        table.add(counts((batch_id % 2, batch_id)), BatchMark("a", batch_id))
    assert len(table.version().folders) == 2
    assert table.has(BatchMark("a", 0))
    assert rows(table.read()) == expected


def test_writer_removes_only_its_own_superseded_folders(spark, tmp_path, counts):
    VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA).replace(counts((1, 1)))
    table = VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA)
    table.replace(counts((2, 2)))
    table.replace(counts((3, 3)))
    table.remove_own_unused_folders()
    assert rows(table.read(2)) == [(2, 2)]
    table.remove_own_unused_folders(grace_seconds=0)
    assert {path.name for path in tmp_path.glob("change=*")} == {
        *table.version(1).folders,
        *table.version(3).folders,
    }
    assert rows(table.read()) == [(3, 3)]


def test_expired_paths_exclude_retained_versions_and_uncommitted_writes(
    spark, tmp_path, counts
):
    table = VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA)
    for write in (table.replace, table.replace, table.add):
        write(counts((1, 1)))
    (tmp_path / "change=000000000004-unfinished").mkdir()
    (tmp_path / "deliveries").mkdir()
    expired = [
        Path(path).name
        for path in versioned.list_expired_paths(spark, str(tmp_path), keep_versions=1)
    ]
    assert expired == [
        "000000000001.json",
        "000000000002.json",
        *table.version(1).folders,
    ]
    assert versioned.list_expired_paths(spark, str(tmp_path), keep_versions=3) == []


def test_replayed_batch_keeps_first_journal_record(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "journal"), "note string")
    assert rows(journal.read()) == []
    for batch_id, note in [(0, "first"), (25_000, "second"), (25_000, "again")]:
        journal.record(BatchMark("a", batch_id), {"note": note})
    assert rows(journal.read()) == [(0, "first"), (25_000, "second")]


def _create_window_counts(spark, *movie_ids):
    return create_df(
        spark,
        WINDOW_COUNT_SCHEMA,
        [(movie_id, timestamp_at(0), timestamp_at(10), 1) for movie_id in movie_ids],
    )


def test_scratch_scope_removes_only_dirs_created_inside_it(spark):
    unscoped_dir = workspace.create_scratch_dir(spark, "outside")
    with workspace.scratch_scope():
        scoped_dir = workspace.create_scratch_dir(spark, "inside")
    assert unscoped_dir.startswith(spark.sparkContext.getCheckpointDir())
    assert [
        Path(directory.removeprefix("file:")).exists()
        for directory in (unscoped_dir, scoped_dir)
    ] == [True, False]


def test_cluster_requires_shared_checkpoint_dir():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(ValueError, match=workspace.CHECKPOINT_SETTING):
        workspace.get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={workspace.CHECKPOINT_SETTING: "hdfs:///shared"}
    )
    assert workspace.get_checkpoint_root(session) == "hdfs:///shared"
