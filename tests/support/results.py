"""Result validation for named queries."""

from __future__ import annotations

import pyarrow as pa

from marquee.plans.listing import all_queries
from tests.support import estimate_checks, factor_checks
from tests.support.tables import assert_same_rows, sql


def assert_query_result(name: str, result: pa.Table, data_dir: str) -> None:
    """Validate a result against the query's reference SQL, or its brute-force check if it has no SQL."""
    if reference_sql := all_queries()[name].sql:
        assert_same_rows(result, sql(data_dir, reference_sql))
    else:
        check = getattr(factor_checks, name, None) or getattr(estimate_checks, name)
        check(result.to_pandas(), data_dir)
