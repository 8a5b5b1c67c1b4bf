"""Parse raw CSV lines into typed rows with a validation status.

Lines read by :mod:`csv_files` are parsed from their ``record`` column; all others must use the standard layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, nullif, struct, trim, when

from marquee.functions.parsing import (
    click_minute,
    parse_csv_fields,
    decimal_number,
    strip_bom_and_cr,
    whole_number,
)
from marquee.sources.csv_files import CLICKS, MOVIES, RATINGS, Layout

MOVIE_COLUMNS = ("movie_id", "title", "category")
RATING_COLUMNS = ("user_id", "movie_id", "rating", "rated_at")

# Statuses shared by all line types: valid, or not the expected number of well-formed fields.
STATUS_OK = "ok"
STATUS_BAD_FIELDS = "bad_fields"

# Sort key that puts numbered lines read from files in delivery order.
FILE_ORDER = ("file_name", "line_id")


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` (``ok``, ``bad_fields`` or ``bad_id``) and, on ``ok`` lines, the movie columns."""
    fields = col("fields")
    has_id = col("movie_id").isNotNull()
    return (
        with_fields(lines, MOVIES)
        .withColumn("movie_id", whole_number(fields[0]))
        .withColumns(
            {
                "title": when(has_id, nullif(fields[1], lit(""))),
                "category": when(has_id, nullif(fields[2], lit(""))),
                "status": _status_column(has_id, otherwise="bad_id"),
            }
        )
        .drop("fields")
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` (``ok``, ``bad_fields`` or ``incomplete``) and the rating columns, null where parsing fails."""
    fields = col("fields")
    is_complete = (
        col("user_id").isNotNull()
        & col("movie_id").isNotNull()
        & col("rating").isNotNull()
    )
    return (
        with_fields(lines, RATINGS)
        .withColumns(
            {
                "user_id": whole_number(fields[0]),
                "movie_id": whole_number(fields[1]),
                "rating": decimal_number(fields[2]),
                "rated_at": whole_number(fields[3]),
            }
        )
        .withColumn("status", _status_column(is_complete, otherwise="incomplete"))
        .drop("fields")
    )


def split_click_lines(lines: DataFrame) -> DataFrame:
    """Split click lines into the string columns ``movie_str`` and ``time_str``; both are null on a malformed line."""
    fields = col("fields")
    return (
        with_fields(lines, CLICKS)
        .withColumns({"movie_str": fields[0], "time_str": fields[1]})
        .drop("fields")
    )


def parse_click_log(click_log: DataFrame) -> DataFrame:
    """Add ``movie_id`` and ``event_time``; each is null if and only if its source string is invalid."""
    return _with_columns_evaluated_once(
        click_log,
        movie_id=whole_number(trim("movie_str")),
        event_time=click_minute(trim("time_str")),
    )


def filter_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed lines whose status is ``ok``."""
    return parsed_df.filter(col("status") == STATUS_OK)


def with_fields(lines: DataFrame, layout: Layout) -> DataFrame:
    """Skip blank and header lines and add ``fields``, which is null on a malformed line."""
    content = col("content")
    raw_text = col("record" if "record" in lines.columns else "raw_line")
    data_lines_df = _with_columns_evaluated_once(
        lines, content=strip_bom_and_cr(raw_text)
    ).filter(~content.isin("", layout.header))
    return _with_columns_evaluated_once(
        data_lines_df, fields=parse_csv_fields(content, layout.header.count(",") + 1)
    ).drop("content", "record")


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a single-row generator so that each is evaluated only once.

    With a plain projection, Catalyst's predicate pushdown would duplicate the expressions into the filter.
    """
    return df.select(
        "*",
        inline(array(struct(*(expr.alias(name) for name, expr in columns.items())))),
    )


def _status_column(is_valid: Column, otherwise: str) -> Column:
    return (
        when(col("fields").isNull(), STATUS_BAD_FIELDS)
        .when(is_valid, STATUS_OK)
        .otherwise(otherwise)
    )
