"""Trip analyses agree with their DuckDB statements; sketches stay within rank error."""

from __future__ import annotations


import pytest

from loglens import runs

from tests.oracle import duck


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_fare_quantiles_within_rank_error(spark, request, which):
    data_dir = request.getfixturevalue(which)
    fares = duck(data_dir).execute(
        "SELECT CAST(tpep_pickup_datetime AS DATE), list(fare_amount ORDER BY fare_amount) FROM taxi_trips "
        "WHERE tpep_pickup_datetime >= TIMESTAMP '2021-01-01' AND tpep_pickup_datetime < TIMESTAMP '2022-01-01' "
        "AND fare_amount IS NOT NULL GROUP BY 1"
    ).fetchall()
    by_day = {d: v for d, v in fares}
    got = runs.approx_daily_fare_quantiles(spark, data_dir).collect()
    assert {r.pickup_date for r in got} == set(by_day)
    for r in got:
        values = by_day[r.pickup_date]
        n = len(values)
        assert r.trips == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.001 * n + 1


def test_schema_preview(spark, sf_dir):
    rows = runs.trip_schema_preview(spark, sf_dir).collect()
    assert rows[1].ordinal == 2 and rows[1].column_name == "tpep_pickup_datetime"
    assert rows[1].data_type == "timestamp_ntz"
    assert [r.ordinal for r in rows] == list(range(1, 21))
    assert all(r.nullable for r in rows)


def test_validation_writes_clean_and_quarantine_tables(spark, sf_dir):
    import tempfile

    from loglens.plans import trip_quality
    from loglens.sources import tables

    out = tempfile.mkdtemp(prefix="loglens-q-") + "/run"
    every = trip_quality.quarantine_trips(spark, tables.trips(spark, sf_dir), out)
    clean = trip_quality.clean_trips(spark, out)
    bad = trip_quality.quarantined_trips(spark, out)
    assert clean.count() + bad.count() == every.count() == tables.trips(spark, sf_dir).count()
    assert bad.where("reason = ''").count() == 0
    assert clean.where("reason != ''").count() == 0
