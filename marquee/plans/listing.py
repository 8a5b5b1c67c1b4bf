"""Discover queries and index them by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from marquee.plans import (
    catalog,
    clicks,
    dashboard,
    neighbours,
    ratings,
    recommender,
    store,
    streams,
)


class Query(NamedTuple):
    """A query function, its description, and the equivalent SQL statement, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    purpose: str
    sql: str | None


def all_queries() -> dict[str, Query]:
    """Return a ``Query`` for every public function in the query modules, keyed by name."""
    return {
        name: Query(
            function,
            inspect.getdoc(function),
            getattr(module, f"{name.upper()}_SQL", None),
        )
        for module in (
            catalog,
            dashboard,
            clicks,
            streams,
            ratings,
            neighbours,
            recommender,
            store,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
