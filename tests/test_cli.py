"""End-to-end tests of the CLI commands on raw input files."""

import json
import os
import shutil
import time

import pytest

from marquee.cli import main
from marquee.jobs.imports import ImportedTables
from marquee.jobs.nightly import SiteTables
from marquee.jobs.retention import ClickArchive
from tests.support.tables import timestamp_at, rows, write_tables


def _records(output):
    return [json.loads(line) for line in output.splitlines()]


def test_query_warns_when_output_is_truncated(spark, folders, capsys):
    for limit, is_truncated in ((1, True), (10_000, False)):
        main(
            ["query", "category_counts", folders["small"], "--rows", str(limit)], spark
        )
        assert ("Only the first" in capsys.readouterr().err) == is_truncated
