"""Compare queries with their reference SQL, and run every query on empty tables."""

from pathlib import Path

import pytest

from marquee.plans.listing import all_queries
from tests.support.tables import assert_same_rows, sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if query.sql]

# These queries report on their inputs or on a fixed set of models, so they return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "input_quality_report": 3,
    "als_tuning": 6,
    "recommender_comparison": 4,
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("folder", ["small", "awkward"])
def test_query_matches_reference_sql(spark, folders, side_by_side, name, folder):
    result = side_by_side(
        lambda name, folder: QUERIES[name].run(spark, folders[folder]).toArrow()
    )
    expected = sql(folders[folder], QUERIES[name].sql)
    assert result.column_names == expected.column_names
    assert expected.num_rows > 0
    assert_same_rows(result, expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, folders, side_by_side, name):
    result = side_by_side(
        lambda name: QUERIES[name].run(spark, folders["empty"]).collect()
    )
    assert len(result) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"| `{name}` |" not in docs] == []
