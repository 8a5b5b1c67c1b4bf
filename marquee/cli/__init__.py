"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

import marquee
from marquee.cli import deliveries, popularity, queries, recommender
from marquee.cli.options import Command
from marquee.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand, creating a Spark session if none is provided."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("marquee").setLevel(logging.INFO)
    args.run(spark or build_session(f"marquee {args.command}"), args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="marquee", description=marquee.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, handler: Command) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    for command_module in (deliveries, popularity, recommender, queries):
        command_module.add_commands(add_command)
    return parser
