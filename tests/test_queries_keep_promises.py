"""Check queries with no SQL equivalent against brute-force results and their accuracy bounds."""

import pytest

from marquee.plans.listing import all_queries
from tests.support.results import assert_query_result

QUERIES = {name: query.run for name, query in all_queries().items() if not query.sql}

# The "awkward" dataset is mostly noise, so model quality guarantees do not apply to it.
QUERIES_REQUIRING_SIGNAL = {
    "als_train_factors",
    "als_predict_later_ratings",
    "click_forecast",
}

CASES = [(name, "medium") for name in QUERIES] + [
    (name, "awkward") for name in QUERIES if name not in QUERIES_REQUIRING_SIGNAL
]


@pytest.mark.parametrize(("name", "folder"), CASES)
def test_query_satisfies_invariants(spark, folders, side_by_side, name, folder):
    result = side_by_side(
        lambda name, folder: QUERIES[name](spark, folders[folder]).toArrow()
    )
    assert_query_result(name, result, folders[folder])
