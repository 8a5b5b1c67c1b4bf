"""CLI commands for ingesting CSV files and maintaining their target tables."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from marquee.analytics.catalog import FEATURED_CATEGORY
from marquee.cli.options import AddCommand
from marquee.jobs import explore, imports, loads, merges, nightly, retention
from marquee.sinks.popularity import TotalsTable
from marquee.sinks.reco_store import RecoStore
from marquee.sinks.versioned import list_expired_paths
from marquee.sources import csv_files, csv_lines
from marquee.sources.tables import read_parquet, read_tables

_KINDS = {
    "movies": csv_files.MOVIES,
    "ratings": csv_files.RATINGS,
    "clicks": csv_files.CLICKS,
}

# Target table class for each kind of Parquet import.
_IMPORTS = {
    "movies": merges.CatalogTable,
    "ratings": merges.RatingsTable,
    "stored_totals": TotalsTable,
    "stored_recos": RecoStore,
}


def add_commands(add_command: AddCommand) -> None:
    """Register this module's subcommands and their arguments."""
    parser = add_command("explore", _run_explore)
    parser.add_argument("files", help="catalogue CSV files")
    parser.add_argument("--category", default=FEATURED_CATEGORY)
    parser.add_argument(
        "--rows", type=int, default=100, help="how many categories and movies to print"
    )

    parser = add_command("load", _run_load)
    parser.add_argument("kind", choices=_KINDS)
    parser.add_argument("files", help="headered CSV files")
    parser.add_argument(
        "folder",
        help="receives the typed table as status=ok, and the quarantine beside it",
    )

    parser = add_command("import", _run_import)
    parser.add_argument("kind", choices=list(_IMPORTS))
    parser.add_argument("files", help="Parquet files with the columns of that kind")
    parser.add_argument("table")

    parser = add_command("import-csv", _run_import_csv)
    parser.add_argument("folder", help="receives the tables ratings, titles and clicks")
    for kind in _KINDS:
        parser.add_argument(f"--{kind}", required=True, help="headered CSV files")

    parser = add_command("archive-clicks", _run_archive_clicks)
    parser.add_argument(
        "files", help="headered CSV files, each of which is one delivery"
    )
    parser.add_argument("archive")
    parser.add_argument(
        "--days",
        type=int,
        default=retention.RETENTION_DAYS,
        help="for how long single clicks are kept",
    )

    parser = add_command("merge", _merge)
    parser.add_argument("kind", choices=_KINDS)
    parser.add_argument("files", help="headered CSV files")
    parser.add_argument("table", help="the catalogue, rating history or totals table")

    parser = add_command("nightly", _run_nightly)
    parser.add_argument("folder", help="holds all of the site's tables")
    parser.add_argument(
        "--run-no",
        type=int,
        required=True,
        help="rises from night to night, such as 20251020",
    )
    parser.add_argument(
        "--opening-tables",
        help="a folder of Parquet tables from which a new site starts",
    )
    for kind in _KINDS:
        parser.add_argument(f"--{kind}", required=True, help="headered CSV files")

    parser = add_command("expired", _run_list_expired)
    parser.add_argument("table")
    parser.add_argument(
        "--keep",
        type=int,
        required=True,
        metavar="VERSIONS",
        help="how many must stay readable",
    )


def _run_explore(spark: SparkSession, options: Namespace) -> None:
    """Show a catalogue's schema, a preview, counts by category and the movies in one category."""
    explore.explore_files(spark, options.files, options.category).show(options.rows)


def _run_load(spark: SparkSession, options: Namespace) -> None:
    """Load CSV files into a typed table and quarantine lines that fail to parse."""
    loaders = {
        "movies": loads.load_movie_lines,
        "ratings": loads.load_rating_lines,
        "clicks": loads.load_click_log,
    }
    lines_df = csv_files.read_numbered_lines(spark, options.files, _KINDS[options.kind])
    loaders[options.kind](
        csv_lines.split_click_lines(lines_df) if options.kind == "clicks" else lines_df,
        options.folder,
    )


def _run_import(spark: SparkSession, options: Namespace) -> None:
    """Initialise a table from existing Parquet data. Does nothing if the table is already populated."""
    _IMPORTS[options.kind](spark, options.table).start_from(
        read_parquet(spark, options.files, options.kind)
    )


def _run_import_csv(spark: SparkSession, options: Namespace) -> None:
    """Import CSV exports of ratings, titles and clicks, in any column order, into three typed tables."""
    tables = imports.ImportedTables(spark, options.folder)
    for kind, count in (
        tables.replace_from(options.ratings, options.movies, options.clicks)
        ._asdict()
        .items()
    ):
        print(f"{kind}: {count} records rejected")


def _run_archive_clicks(spark: SparkSession, options: Namespace) -> None:
    """Archive click files, roll up older days into counts, and list the directories that are safe to delete."""
    archive = retention.ClickArchive(spark, options.archive, options.days)
    lines_df = csv_files.read_numbered_lines(spark, options.files, csv_files.CLICKS)
    archive.take_in(csv_lines.split_click_lines(lines_df), delivery="file_name")
    for path in archive.unused_paths():
        print(path)


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Merge CSV files into the catalogue, the rating history or the click totals."""
    if options.kind == "movies":
        lines_df = csv_files.read_numbered_lines(spark, options.files, csv_files.MOVIES)
        merges.CatalogTable(spark, options.table).merge_lines(
            lines_df, delivery_order=csv_lines.FILE_ORDER
        )
    elif options.kind == "ratings":
        lines_df = csv_files.read_lines(spark, options.files, csv_files.RATINGS)
        merges.RatingsTable(spark, options.table).merge_lines(lines_df)
    else:
        click_log_df = csv_lines.split_click_lines(
            csv_files.read_lines(spark, options.files, csv_files.CLICKS)
        )
        merges.backfill_totals(
            TotalsTable(spark, options.table), click_log_df, delivery="file_name"
        )


def _run_nightly(spark: SparkSession, options: Namespace) -> None:
    """Load and merge the nightly files, retrain, and publish totals and recommendations together."""
    site_tables = nightly.SiteTables(spark, options.folder)
    if options.opening_tables:
        site_tables.start_from(*read_tables(spark, options.opening_tables, *_IMPORTS))
    site_tables.refresh(
        nightly.NightlyInputs.from_files(
            spark, options.movies, options.ratings, options.clicks
        ),
        options.run_no,
    )


def _run_list_expired(spark: SparkSession, options: Namespace) -> None:
    """List the paths not referenced by a table's latest versions, without deleting them."""
    for path in list_expired_paths(spark, options.table, options.keep):
        print(path)
