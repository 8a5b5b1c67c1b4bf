"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from marquee.sources.tables import SCHEMAS
from tests.support import awkward, tables

# Test time is dominated by planning tiny jobs, so the optimizing JIT compiler is not worth its overhead.
_TEST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create the shared session, using a large, fractional-hour UTC offset to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "2g")
        .config("spark.driver.extraJavaOptions", _TEST_JVM_OPTIONS)
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Australia/Adelaide")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.maxMetadataStringLength", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folders(spark, data_root, tmp_path_factory) -> dict[str, str]:
    """Return the dataset directories: regular tables at two scale factors, edge-case tables and empty tables."""
    return {
        "small": str(data_root / "sf0.001"),
        "medium": str(data_root / "sf0.01"),
        "awkward": tables.write_tables(
            tmp_path_factory.mktemp("awkward"), **awkward.tables()
        ),
        "empty": tables.write_tables(
            tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
        ),
    }


@pytest.fixture(scope="module")
def _started_cases():
    pool = ThreadPoolExecutor(max_workers=6)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, _started_cases):
    """Provide a helper that returns ``func(**params)`` for the current case of a parametrized test.

    The first case submits all selected cases to a thread pool, because one small Spark job leaves most cores idle.
    """
    pool, futures = _started_cases

    def get_result(func):
        if request.node not in futures:
            cases = [
                item
                for item in request.session.items
                if getattr(item, "function", None) is request.function
            ]
            futures.update(
                {case: pool.submit(func, **case.callspec.params) for case in cases}
            )
        return futures[request.node].result()

    return get_result
