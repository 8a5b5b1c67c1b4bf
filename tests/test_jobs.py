"""Tests that batch jobs are idempotent and recover from interrupted runs."""

import math
from datetime import date

import pytest

from marquee.analytics.audiences import estimate_combined_audiences
from marquee.jobs import loads
from marquee.jobs.imports import ImportedTables
from marquee.jobs.nightly import NightlyInputs, SiteTables
from marquee.jobs.retention import ClickArchive
from marquee.models.factors import ALSSettings
from tests.support.tables import timestamp_at, create_df, lines, rows

FAST_SETTINGS = ALSSettings(rank=2, iterations=2)


def _simulate_outage(*_, **__):
    raise OSError("outage")


def test_reload_appends_only_missing_lines(spark, tmp_path):
    # The unclosed quote on the second line is a synthetic test case.
    raw_lines = ["1,One,Drama", '2,"Two,Drama', "3,Three,"]
    for batch in (raw_lines[:2], raw_lines, raw_lines):
        loaded = loads.load_movie_lines(lines(spark, *batch), str(tmp_path))
    assert rows(loaded.typed.select("movie_id", "title", "category")) == [
        (1, "One", "Drama"),
        (3, "Three", None),
    ]
    assert rows(loaded.quarantine.select("file_name", "raw_line", "status")) == [
        ("a.csv", raw_lines[1], "bad_fields")
    ]


def test_late_clicks_are_written_to_their_date_partition(spark, tmp_path):
    initial_batch = [
        (1, "7", "2025/10/13 0:00", 0),
        (2, "7", "2025/10/14 0:00", 0),
        (3, "7", "never", 0),
    ]
    late_batch = [(4, "7", "2025/10/13 0:00", 1)]
    for batch in (initial_batch, late_batch, initial_batch + late_batch):
        loaded = loads.load_click_log(
            create_df(spark, "click_log", batch), str(tmp_path)
        )
    first_day = spark.read.parquet(str(tmp_path / "status=ok" / "click_day=2025-10-13"))
    assert (rows(first_day.select("line_id")), loaded.typed.count()) == (
        [(1,), (4,)],
        3,
    )
    assert rows(loaded.quarantine.select("line_id", "time_str", "status")) == [
        (3, "never", "bad_time")
    ]


def test_nightly_release_is_atomic_and_idempotent(spark, tmp_path):
    site = SiteTables(spark, str(tmp_path))
    seed_tables = {
        "movies": [],
        "ratings": [(1, 7, 4.0, 1)],
        "stored_totals": [(7, 100, None)],
        "stored_recos": [],
    }
    site.start_from(
        *(create_df(spark, name, records) for name, records in seed_tables.items())
    )
    clicks = create_df(spark, "click_log", [(1, "7", "2025/10/13 0:00", 0)])
    inputs = NightlyInputs(
        lines(spark, "7,Seven,Drama"), lines(spark, "2,7,5,2"), clicks
    )
    site.recos.add = _simulate_outage
    with pytest.raises(OSError, match="outage"):
        site.refresh(inputs, 20251014, FAST_SETTINGS)
    assert rows(site.released()["totals"]) == []

    for _ in range(2):
        SiteTables(spark, str(tmp_path)).refresh(inputs, 20251014, FAST_SETTINGS)
    assert rows(site.released()["totals"]) == [(7, 101, timestamp_at())]
    assert rows(site.released()["recos"].select("row_key", "movie_title")) == [
        ("1_7", "Seven"),
        ("2_7", "Seven"),
    ]
    assert site.models.table.version().number == site.releases.read().count() == 1


def test_archive_rolls_up_clicks_exactly_once_despite_failures_replays_and_late_data(
    spark, tmp_path
):
    def make_batch(batch_id, *days):
        return create_df(
            spark,
            "click_log",
            [
                (10 * batch_id + day, "7", f"2025/10/{day} 0:00", batch_id)
                for day in days
            ],
        )

    archive = ClickArchive(spark, str(tmp_path), days_kept=2)
    archive.take_in(make_batch(1, 1, 2))
    (retained_file,) = tmp_path.glob("raw/*/click_day=2025-10-02/*.parquet")
    failing_archive = ClickArchive(spark, str(tmp_path), days_kept=2)
    failing_archive.daily.add = _simulate_outage
    with pytest.raises(OSError, match="outage"):
        failing_archive.take_in(make_batch(3, 3))
    for late_or_replayed in (make_batch(3, 3), make_batch(2, 1), make_batch(3, 3)):
        archive.take_in(late_or_replayed)
    assert rows(
        archive.read().select("tier", "click_day", "line_id", "click_count")
    ) == [
        ("daily", date(2025, 10, 1), None, 2),
        ("raw", date(2025, 10, 2), 12, 1),
        ("raw", date(2025, 10, 3), 33, 1),
    ]
    assert retained_file.exists() and not list(
        tmp_path.glob("raw/*/click_day=2025-10-01")
    )
    assert len(archive.unused_paths()) == 1
