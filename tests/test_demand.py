"""The demand forecast beats plain forecasts and sees nothing of its own month."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from loglens import runs
from loglens.operators import demand
from loglens.sources import tables

from tests.oracle import duck

# Pickups of every borough and hour of the year.
HOURLY = """
WITH t AS (SELECT coalesce(borough, 'Unknown') AS borough, date_trunc('hour', tpep_pickup_datetime) AS h
           FROM taxi_trips LEFT JOIN taxi_zones ON pu_location_id = location_id),
b AS (SELECT DISTINCT coalesce(borough, 'Unknown') AS borough FROM taxi_zones UNION SELECT 'Unknown'),
g AS (SELECT unnest(generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2021-12-31 23:00', INTERVAL 1 HOUR)) AS h)
SELECT b.borough, g.h, count(t.h) AS n FROM b CROSS JOIN g LEFT JOIN t ON t.borough = b.borough AND t.h = g.h GROUP BY 1, 2
"""


def _error(pairs):
    return math.sqrt(sum((a - b) ** 2 for a, b in pairs) / len(pairs))


@pytest.mark.parametrize("which", ["sf_dir", "small_dir"])
def test_better_than_last_week_and_than_the_mean(spark, request, which):
    data_dir = request.getfixturevalue(which)
    counts = {(b, h): n for b, h, n in duck(data_dir).execute(HOURLY).fetchall()}
    found = runs.borough_demand_forecast(spark, data_dir).collect()
    december = {k: n for k, n in counts.items() if k[1].month == 12}
    assert {(r.borough, r.hour_start): r.pickups for r in found} == december and len(found) == len(december)
    assert min(r.forecast for r in found) >= 0
    week = {(b, h.weekday(), h.hour): n for (b, h), n in counts.items() if h.month == 11 and h.day >= 24}
    before = {}
    for (b, h), n in counts.items():
        if h.month < 12:
            before.setdefault(b, []).append(n)
    last_week = _error([(n, week[b, h.weekday(), h.hour]) for (b, h), n in december.items()])
    mean = _error([(n, sum(before[b]) / len(before[b])) for (b, h), n in december.items()])
    assert _error([(r.pickups, r.forecast) for r in found]) <= 0.85 * max(last_week, mean)


def test_later_trips_do_not_change_the_forecast(spark, small_dir):
    trips, zones = tables.trips(spark, small_dir), tables.zones(spark, small_dir)
    whole = demand.borough_demand_forecast(trips, zones)
    early = demand.borough_demand_forecast(trips.where(F.col("tpep_pickup_datetime") < "2021-12-01"), zones)
    keys = ["borough", "hour_start", "forecast"]
    assert sorted(map(tuple, whole.select(keys).collect())) == sorted(map(tuple, early.select(keys).collect()))
    assert early.agg(F.sum("pickups")).first()[0] == 0
