"""Tests for parsing raw text and files. The malformed lines are synthetic test data."""

import csv
import gzip
import io
from datetime import UTC, date, datetime
from random import Random

import pytest
from pyspark.sql.functions import col

from marquee.analytics.clicks import (
    SlidingWindow,
    assign_buckets,
    count_clicks_by_window,
    format_window_bounds,
)
from marquee.functions import parsing, times
from marquee.sources import csv_lines
from tests.support.tables import timestamp_at, create_df, lines, rows


def _apply_to_values(spark, function, values, data_type="string"):
    indexed_df = create_df(spark, f"place int, value {data_type}", enumerate(values))
    results = (
        result for _, result in rows(indexed_df.select("place", function(col("value"))))
    )
    return dict(zip(values, results, strict=True))


def test_parse_csv_fields_round_trips_csv_writer_output(spark):
    rng, expected = Random(1), {}
    for _ in range(500):
        fields = [
            "".join(rng.choices("a,,\" \\'é武\U0001f3ac", k=rng.randrange(5)))
            for _ in range(3)
        ]
        line, quoting = io.StringIO(), rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(line, quoting=quoting, lineterminator="").writerow(fields)
        expected[line.getvalue()] = fields
    expected |= dict.fromkeys(
        ['1,"open,x', '1,a"b,x', '1,"a"b,x', "1,2", "1,2,3,4", '"1,2",3', None]
    )
    assert (
        _apply_to_values(
            spark, lambda line: parsing.parse_csv_fields(line, 3), list(expected)
        )
        == expected
    )


@pytest.mark.parametrize(
    ("function", "valid", "invalid"),
    [
        (
            parsing.whole_number,
            {"0": 0, "007": 7, "9" * 18: 10**18 - 1},
            ["", "-1", "+1", " 1", "1\n", "1" * 19, "٧"],
        ),
        (
            parsing.decimal_number,
            {"4": 4.0, "-0.5": -0.5, "10.25": 10.25},
            ["4.", ".5", "1e1", "NaN", "4,5", "4d"],
        ),
        (
            parsing.canonical_id,
            {"7": 7, "-7": -7, str(2**63 - 1): 2**63 - 1},
            ["07", "7 ", "+7", "7.0", str(2**63)],
        ),
        (
            parsing.click_minute,
            {
                "2025/10/13 8:05": timestamp_at(300, hours=8),
                "2024/02/29 00:00": datetime(2024, 2, 29, tzinfo=UTC),
            },
            [
                "2025/2/29 8:05",
                "2025/9/15 24:00",
                "2025-9-15 8:05",
                "2025/9/15 8:05:00",
                "2025/9/15",
            ],
        ),
    ],
)
def test_invalid_text_parses_to_null(spark, function, valid, invalid):
    expected = {**valid, **dict.fromkeys([None, *invalid])}
    assert _apply_to_values(spark, function, list(expected)) == expected


def test_line_status_reports_rejection_reason(spark):
    movies = lines(spark, "movieId,title,category\r", "", '1,"A, B",\r', "x,A,B", "2,A")
    assert rows(
        csv_lines.parse_movie_lines(movies).select(
            "line_id", "status", *csv_lines.MOVIE_COLUMNS
        )
    ) == [
        (3, "ok", 1, "A, B", None),
        (4, "bad_id", None, None, None),
        (5, "bad_fields", None, None, None),
    ]
    ratings = lines(spark, "1,2,3.5,", "1,,3.5,9", "1,2,3.5")
    assert rows(
        csv_lines.parse_rating_lines(ratings).select(
            "line_id", "status", *csv_lines.RATING_COLUMNS
        )
    ) == [
        (1, "ok", 1, 2, 3.5, None),
        (2, "incomplete", 1, None, 3.5, 9),
        (3, "bad_fields", None, None, None, None),
    ]


def test_time_functions_use_utc_before_and_after_epoch(spark):
    # Read as local time, the second timestamp falls in the session time zone's spring DST gap.
    timestamps = [
        timestamp_at(-0.000001),
        datetime(2025, 10, 5, 2, 30, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
    ]
    texts = ["2025-10-12 23:59:59", "2025-10-05 02:30:00", "1969-12-31 23:59:59"]
    hours = [
        timestamp.replace(minute=0, second=0, microsecond=0) for timestamp in timestamps
    ]
    days = [date.fromisoformat(text[:10]) for text in texts]
    for function, expected in (
        (times.utc_text, texts),
        (times.utc_hour, hours),
        (times.utc_day, days),
    ):
        assert (
            list(_apply_to_values(spark, function, timestamps, "timestamp").values())
            == expected
        )


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    clicks = create_df(
        spark,
        "movie_id bigint, event_time timestamp",
        [(1, timestamp_at(10)), (1, timestamp_at(9.999999)), (None, timestamp_at(10))],
    )
    assert rows(format_window_bounds(count_clicks_by_window(clicks))) == [
        (1, "2025-10-13 00:00:00", "2025-10-13 00:00:10", 1),
        (1, "2025-10-13 00:00:05", "2025-10-13 00:00:15", 2),
        (1, "2025-10-13 00:00:10", "2025-10-13 00:00:20", 1),
    ]
    assert rows(count_clicks_by_window(clicks, SlidingWindow(60, 60))) == [
        (1, timestamp_at(0), timestamp_at(60), 2)
    ]


def test_assign_buckets_splits_clicks_in_4_2_2_ratio(spark):
    clicks = create_df(
        spark,
        "click_id bigint, event_time timestamp",
        [(click_id, None) for click_id in range(-8, 8)],
    )
    assert [bucket for *_, bucket in rows(assign_buckets(clicks))] == [
        101,
        101,
        101,
        101,
        102,
        102,
        105,
        105,
    ] * 2
