"""Numeric column helpers."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, avg, col, lit, rint, split, sqrt

TIE_DECIMALS = 9


def is_finite(value: Column | str) -> Column:
    """Check that a value is not null, NaN or infinite. Spark orders NaN above infinity, so one comparison suffices."""
    return F.abs(value) < math.inf


def round_for_ties(score: Column | str) -> Column:
    """Return a rounded sort key so that scores differing only by floating-point summation order tie."""
    return rint((col(score) if isinstance(score, str) else score) * 10.0**TIE_DECIMALS)


def dot_product(left_col: str, right_col: str, length: int) -> Column:
    """Compute the dot product of two array columns, unrolled to stay within whole-stage codegen."""
    terms = (
        col(left_col)[index].cast("double") * col(right_col)[index]
        for index in range(length)
    )
    return reduce(operator.add, terms)


def number_array(values: Iterable[float], element_type: str) -> Column:
    """Build a constant numeric array, avoiding the several Py4J calls per element that ``F.lit`` would make."""
    return array_remove(split(lit(",".join(map(str, values))), ","), "").cast(
        f"array<{element_type}>"
    )


def root_mean_square(error: Column) -> Column:
    """Aggregate ``error`` to its root mean square, or null for empty input."""
    return sqrt(avg(error * error))
