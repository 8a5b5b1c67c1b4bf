"""Run one of the corpus queries: ``python -m marquee.llm NAME FOLDER``."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from marquee.cli.options import output_result, add_output_options
from marquee.llm import queries
from marquee.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected query, creating a Spark session if none is given."""
    parser = ArgumentParser(
        prog="python -m marquee.llm",
        description="Apply a text operator to a whole table.",
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = add_output_options(
                subparsers.add_parser(
                    name, help=query.__doc__, description=query.__doc__
                )
            )
            subparser.add_argument(
                "data_dir", help="holds the tables, each as <table>.parquet"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    output_result(
        args.query(spark or build_session(f"marquee {args.name}"), args.data_dir), args
    )


if __name__ == "__main__":
    main()
