"""CLI command for running named queries."""

from __future__ import annotations

from argparse import Namespace, RawDescriptionHelpFormatter

from pyspark.sql import SparkSession

from marquee.cli.options import AddCommand, output_result, add_output_options
from marquee.plans.listing import all_queries


def add_commands(add_command: AddCommand) -> None:
    """Register this module's subcommands and their arguments."""
    queries = all_queries()
    parser = add_output_options(add_command("query", _run_query))
    parser.add_argument(
        "name", choices=list(queries), metavar="NAME", help="one of the queries below"
    )
    parser.add_argument("data_dir", help="holds the tables, each as <table>.parquet")
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "queries:\n" + "\n".join(
        f"  {name:<31}{query.purpose}" for name, query in queries.items()
    )


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query against a directory of Parquet tables."""
    output_result(all_queries()[options.name].run(spark, options.data_dir), options)
