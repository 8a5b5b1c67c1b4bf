"""CLI commands for aggregating clicks and serving dashboard data."""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from marquee.analytics import dashboard
from marquee.analytics.clicks import HOT_WINDOW, SlidingWindow
from marquee.cli.options import (
    INPUT_HELP,
    AddCommand,
    output_result,
    run_stream,
    add_output_options,
    add_stream_options,
)
from marquee.jobs.reports import publish_daily_charts
from marquee.sinks.database import DashboardDatabase
from marquee.sinks.jdbc import Database
from marquee.sources.csv_files import stream_lines
from marquee.sources.csv_lines import parse_click_log
from marquee.sources.inputs import read_movies
from marquee.sources.tables import read_parquet, stream_parquet
from marquee.streaming import hot_movies, totals, windows

_PROPERTIES_HELP = "a JSON file of connection settings, such as credentials"

# Streaming jobs that require only a click stream and a job directory.
_CLICK_STREAMS = {
    "running-totals": totals.RunningTotalsJob,
    "distinct-totals": totals.DistinctClickTotalsJob,
    "increments": totals.IncrementLedgerJob,
    "leaderboards": totals.LeaderboardHistoryJob,
    "heavy-hitters": totals.HeavyHittersJob,
    "windows": windows.CorrectedWindowsJob,
    "closed-windows": windows.ClosedWindowsJob,
    "late-clicks": windows.LateClicksJob,
    "rushes": windows.ClickRunsJob,
}


def add_commands(add_command: AddCommand) -> None:
    """Register this module's subcommands and their arguments."""
    _add_hot_list_options(add_command("hot-movies", _run_hot_movies))

    parser = add_command("dashboard", _run_dashboard)
    parser.add_argument(
        "view", choices=["leaderboard", "chart", "hot-list", "progress"]
    )
    parser.add_argument(
        "source",
        help="the folder of a hot-movies job, or the JDBC address given to sync-database",
    )
    parser.add_argument("--properties", type=Path, help=_PROPERTIES_HELP)
    add_output_options(parser)

    parser = _add_hot_list_options(add_command("sync-database", _run_sync_database))
    parser.add_argument("--url", required=True, help="a JDBC address")
    parser.add_argument("--properties", type=Path, help=_PROPERTIES_HELP)
    parser.add_argument(
        "--totals-only", action="store_true", help="keep no hot list in the database"
    )

    parser = add_command("stream", _run_streaming_job)
    parser.add_argument("job", choices=list(_CLICK_STREAMS))
    add_output_options(add_stream_options(parser))

    parser = add_output_options(
        add_stream_options(add_command("category-hours", _run_category_hours))
    )
    parser.add_argument("--movies", required=True, help=INPUT_HELP)

    parser = add_command("charts", _run_charts)
    parser.add_argument(
        "clicks", help="Parquet files with all clicks of the days to publish"
    )
    parser.add_argument("table")
    parser.add_argument("--movies", required=True, help=INPUT_HELP)


def _add_hot_list_options(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--format",
        choices=["parquet", "csv"],
        default="parquet",
        help="of the click files",
    )
    parser.add_argument(
        "--opening-totals", help="Parquet totals from which a new table starts"
    )
    parser.add_argument(
        "--window", type=int, default=HOT_WINDOW.length_seconds, metavar="SECONDS"
    )
    parser.add_argument(
        "--slide", type=int, default=HOT_WINDOW.slide_seconds, metavar="SECONDS"
    )
    return add_stream_options(parser)


def _run_hot_movies(spark: SparkSession, options: Namespace) -> None:
    """Maintain the hot list and all-time totals from a stream of click files."""
    job_class = (
        hot_movies.ClickLogJob if options.format == "csv" else hot_movies.HotMoviesJob
    )
    job = job_class(spark, options.folder, SlidingWindow(options.window, options.slide))
    if options.opening_totals:
        job.totals.start_from(
            read_parquet(spark, options.opening_totals, "stored_totals")
        )
    if options.format == "csv":
        job.reading(hot_movies.click_texts)
    run_stream(job, _read_click_stream(spark, options.input, options.format), options)


def _run_dashboard(spark: SparkSession, options: Namespace) -> None:
    """Read a dashboard view from a hot-movies job's tables or from the database."""
    if options.source.startswith("jdbc:"):
        if options.view == "progress":
            raise SystemExit(
                "the database keeps no progress log; give the folder of a hot-movies job"
            )
        database = _open_dashboard_database(spark, options.source, options.properties)
        read_totals, read_hot_list = database.totals, database.hot_list
    else:
        job = hot_movies.HotMoviesJob(spark, options.source)
        read_totals, read_hot_list = job.totals.read, job.hot_list.read
    views = {
        "leaderboard": lambda: dashboard.leaderboard(read_totals()).orderBy("rank_no"),
        "chart": lambda: dashboard.chart(read_totals()).orderBy("rank_no"),
        "hot-list": lambda: dashboard.busiest_windows(read_hot_list()).orderBy(
            "rank_no"
        ),
        "progress": lambda: job.progress().orderBy("batch_id", ascending=False),
    }
    output_result(dashboard.camel_cased(views[options.view]()), options)


def _run_sync_database(spark: SparkSession, options: Namespace) -> None:
    """Sync the hot list and all-time totals to a relational database."""
    database = _open_dashboard_database(spark, options.url, options.properties)
    window = (
        None if options.totals_only else SlidingWindow(options.window, options.slide)
    )
    job = hot_movies.DatabaseSyncJob(spark, options.folder, database, window)
    if options.opening_totals:
        database.start_from(
            read_parquet(spark, options.opening_totals, "stored_totals")
        )
    if options.format == "csv":
        job.reading(lambda lines_df: parse_click_log(hot_movies.click_texts(lines_df)))
    run_stream(job, _read_click_stream(spark, options.input, options.format), options)


def _run_streaming_job(spark: SparkSession, options: Namespace) -> None:
    """Run the selected job on a Parquet click stream and output its result when it terminates."""
    job = _CLICK_STREAMS[options.job](spark, options.folder)
    run_stream(job, _read_click_stream(spark, options.input), options)
    output_result(job.result(), options)


def _run_category_hours(spark: SparkSession, options: Namespace) -> None:
    """Maintain hourly counts per category from a Parquet click stream and output them when the job terminates."""
    job = totals.CategoryHoursJob(
        spark, options.folder, read_movies(spark, options.movies)
    )
    run_stream(job, _read_click_stream(spark, options.input), options)
    output_result(job.result(), options)


def _run_charts(spark: SparkSession, options: Namespace) -> None:
    """Publish each category's daily top ten, overwriting only the days present in the input."""
    clicks_df = read_parquet(spark, options.clicks, "click_stream")
    publish_daily_charts(clicks_df, read_movies(spark, options.movies), options.table)


def _read_click_stream(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    return (
        stream_lines(spark, path)
        if file_format == "csv"
        else stream_parquet(spark, path, "click_stream")
    )


def _open_dashboard_database(
    spark: SparkSession, url: str, properties: Path | None
) -> DashboardDatabase:
    return DashboardDatabase(
        Database(spark, url, json.loads(properties.read_text()) if properties else {})
    )
