"""Tests for recomputing counts of windows closed by the watermark."""

from marquee.analytics.clicks import WINDOW_COUNT_SCHEMA, format_window_bounds
from marquee.streaming.windows import ClosedWindowsJob
from tests.support.tables import timestamp_at, create_df, rows


def test_corrections_report_count_mismatches_without_a_join(spark, tmp_path, capsys):
    def make_window_row(movie, start, *counts):
        return (
            movie,
            timestamp_at(seconds=start),
            timestamp_at(seconds=start + 10),
            *counts,
        )

    emitted = [
        make_window_row(1, -5, 1),
        make_window_row(1, 0, 2),
        make_window_row(9, 0, 4),
    ]
    create_df(spark, WINDOW_COUNT_SCHEMA, emitted).write.parquet(f"{tmp_path}/output")
    clicks = [
        (movie, timestamp_at(seconds=second))
        for movie, second in [(1, 1), (1, 1), (2, 7), (None, 1), (3, 60)]
    ]
    archive = create_df(
        spark, "movie_id bigint, event_time timestamp", [*clicks, (1, None)]
    )
    corrections = ClosedWindowsJob(spark, str(tmp_path)).corrections(archive)
    expected = create_df(
        spark,
        f"{WINDOW_COUNT_SCHEMA}, emitted_count bigint",
        [make_window_row(1, -5, 2, 1), make_window_row(2, 0, 1, 0)],
    )
    assert corrections.dtypes == format_window_bounds(expected).dtypes
    assert rows(corrections) == rows(format_window_bounds(expected))
    corrections.explain()
    assert "Join" not in capsys.readouterr().out
