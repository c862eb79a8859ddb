"""Reconciled deliveries and cache reuse agree with DuckDB."""

from __future__ import annotations

import pytest

from loglens import runs
from loglens.operators import deliveries

from tests.oracle import assert_same_rows

CASES = [
    (runs.log_delivery_reconciliation, deliveries.DELIVERY_RECONCILIATION_SQL),
    (runs.cache_efficiency, deliveries.CACHE_EFFICIENCY_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_duckdb(spark, request, which, run, sql):
    data_dir = request.getfixturevalue(which)
    found = run(spark, data_dir)
    assert_same_rows(found, sql, data_dir)
    assert found.count() > 0
