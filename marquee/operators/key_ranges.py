"""Build a range filter on a batch's keys to enable data skipping when scanning a sorted table."""

from __future__ import annotations

from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, lit, log2

MAX_RANGES = 32

# Keys are binned by distance from the maximum key, with this many bins per doubling (at most 1,024 bins).
_STEPS_PER_DOUBLING = 16


def covering_ranges(df: DataFrame, key_col: str) -> tuple[Column, int]:
    """Return a range predicate covering all integer ``key_col`` values, and the count of rows with a non-null key.

    The predicate combines up to ``MAX_RANGES`` ranges, chosen to exclude the widest gaps between key bins.
    """
    max_key = df.agg(F.max(key_col)).first()[0]
    if max_key is None:
        return lit(False), 0
    distance = lit(max_key).cast("decimal(20)") - col(key_col)
    bins = df.dropna(subset=key_col).groupBy(
        floor(log2(distance + 1) * _STEPS_PER_DOUBLING)
    )
    lows, highs, counts = zip(
        *sorted(
            row[1:]
            for row in bins.agg(F.min(key_col), F.max(key_col), count("*")).collect()
        )
    )
    split_indices = nlargest(
        MAX_RANGES - 1, range(1, len(lows)), key=lambda i: lows[i] - highs[i - 1]
    )
    ranges = pairwise([0, *sorted(split_indices), len(lows)])
    return expr(
        " OR ".join(
            f"{key_col} BETWEEN {lows[a]}L AND {highs[b - 1]}L" for a, b in ranges
        )
    ), sum(counts)
