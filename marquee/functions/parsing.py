"""Strict parsers for raw text. Invalid input yields null; it never raises and is never repaired."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

from marquee.functions.numeric import is_finite
from marquee.functions.times import parse_utc_timestamp

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Eighteen digits always fit a signed 64-bit integer.
_UNSIGNED_INTEGER = r"\A[0-9]{1,18}\z"
_DECIMAL_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?\z"
_SIGNED_INTEGER = r"\A-?[0-9]+\z"
_NUMBER_WITH_EXPONENT = r"\A-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"

# Click log timestamp format: yyyy/M/d H:mm, e.g. 2025/9/15 8:05.
_CLICK_TIMESTAMP = r"\A(?!0000)[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}\z"

# One RFC 4180 field. Possessive quantifiers keep matching linear and avoid stack overflows on long titles.
_CSV_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def whole_number(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint."""
    return when(text.rlike(_UNSIGNED_INTEGER), text.try_cast("bigint"))


def decimal_number(text: Column) -> Column:
    """Parse digits with an optional minus sign and optional fractional part as a double."""
    return when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))


def parse_signed_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a bigint, returning null on overflow."""
    return when(text.rlike(_SIGNED_INTEGER), text.try_cast("bigint"))


def parse_finite_number(text: Column) -> Column:
    """Parse a :func:`decimal_number` with an optional exponent as a double, returning null on overflow."""
    value = text.try_cast("double")
    return when(text.rlike(_NUMBER_WITH_EXPONENT) & is_finite(value), value)


def canonical_id(text: Column) -> Column:
    """Parse an ID in canonical decimal form: ``'7'`` is valid, while ``'07'`` and ``'7 '`` yield null."""
    value = text.try_cast("bigint")
    return when(value.cast("string") == text, value)


def click_minute(text: Column) -> Column:
    """Parse a minute-precision click log timestamp as UTC, returning null for an invalid date or time."""
    return when(
        text.rlike(_CLICK_TIMESTAMP),
        parse_utc_timestamp(replace(text, lit("/"), lit("-"))),
    )


def strip_bom_and_cr(raw_line: Column) -> Column:
    """Strip a leading byte-order mark and a trailing carriage return, if present."""
    bom_length = raw_line.startswith(BYTE_ORDER_MARK).cast("int")
    cr_length = raw_line.endswith("\r").cast("int")
    return raw_line.substr(bom_length + 1, length(raw_line) - bom_length - cr_length)


def parse_csv_fields(line: Column, field_count: int) -> Column:
    """Split a line into unquoted fields, returning null unless it has exactly ``field_count`` RFC 4180 fields.

    Spark's CSV reader tolerates unclosed and stray quotes, so it cannot flag those lines as
    malformed. For performance, the regular expression runs only on lines that contain a quote.
    """
    record_pattern = r"\A" + ",".join([_CSV_FIELD] * field_count) + r"\z"
    fields = array(
        *(
            _unquote(regexp_extract(line, record_pattern, index + 1))
            for index in range(field_count)
        )
    )
    comma_count = octet_length(line) - octet_length(replace(line, lit(",")))
    return when(line.contains('"'), when(line.rlike(record_pattern), fields)).when(
        comma_count == field_count - 1, split(line, ",")
    )


def split_raw_csv_fields(line: Column) -> Column:
    """Split a line into any number of RFC 4180 fields, preserving quotes. Return null if it is malformed."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(rf"\G{_CSV_FIELD},"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        array_join(fields, ",") == line, fields
    )


def _unquote(field: Column) -> Column:
    return replace(regexp_replace(field, r'\A"|"\z', ""), lit('""'), lit('"'))
