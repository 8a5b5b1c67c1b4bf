"""UTC date and time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    timestamp_seconds,
    unix_micros,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND


def period_index(time: Column | str, period_seconds: int) -> Column:
    """Return the epoch-based index of the period containing ``time``, using exact integer arithmetic."""
    epoch_micros = unix_micros(time)
    period_micros = lit(period_seconds * MICROS_PER_SECOND)
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, period_micros), period_micros
    )


def period_start(index: Column, period_seconds: int) -> Column:
    """Return the start timestamp of a period, given its :func:`period_index`."""
    return timestamp_seconds(index * period_seconds)


def utc_hour(time: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return period_start(period_index(time, SECONDS_PER_HOUR), SECONDS_PER_HOUR)


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(time, SECONDS_PER_DAY).cast("int"))


def utc_text(time: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, truncating fractional seconds."""
    return (
        _epoch_timestamp_ntz() + period_index(time, 1).cast("interval second")
    ).cast("string")


def parse_utc_timestamp(text: Column) -> Column:
    """The instant, to the second, of a UTC time written like ``2025-9-15 8:05``; null if the calendar lacks it."""
    return timestamp_seconds(
        (text.try_cast("timestamp_ntz") - _epoch_timestamp_ntz()).cast("bigint")
    )


def _epoch_timestamp_ntz() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
