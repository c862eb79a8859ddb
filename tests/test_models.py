"""Models beat their baselines on held-out months; profiles cover every application."""

from __future__ import annotations

import pytest

from loglens import runs

from tests.oracle import duck

TIP_ROWS_SQL = """
SELECT count(*) FILTER (WHERE month(tpep_pickup_datetime) <= 9), count(*) FILTER (WHERE month(tpep_pickup_datetime) > 9)
FROM taxi_trips WHERE payment_type = 1 AND fare_amount > 0
  AND tpep_pickup_datetime >= TIMESTAMP '2021-01-01' AND tpep_pickup_datetime < TIMESTAMP '2022-01-01'
"""

DURATION_ROWS_SQL = """
SELECT count(*) FILTER (WHERE month(tpep_pickup_datetime) <= 9), count(*) FILTER (WHERE month(tpep_pickup_datetime) > 9)
FROM taxi_trips WHERE tpep_pickup_datetime >= TIMESTAMP '2021-01-01' AND tpep_pickup_datetime < TIMESTAMP '2022-01-01'
  AND tpep_dropoff_datetime > tpep_pickup_datetime AND trip_distance > 0 AND trip_distance < 100
  AND date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) <= 18000000000
"""


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_tip_model_beats_mean(spark, request, which):
    data_dir = request.getfixturevalue(which)
    (r,) = runs.tip_amount_model(spark, data_dir).collect()
    assert (r.train_rows, r.test_rows) == duck(data_dir).execute(TIP_ROWS_SQL).fetchall()[0]
    assert r.rmse <= 0.75 * r.baseline_rmse


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_duration_model_beats_median(spark, request, which):
    data_dir = request.getfixturevalue(which)
    (r,) = runs.trip_duration_model(spark, data_dir).collect()
    assert (r.train_rows, r.test_rows) == duck(data_dir).execute(DURATION_ROWS_SQL).fetchall()[0]
    assert r.mae <= 0.7 * r.baseline_mae


def test_profiles_cover_the_timeline(spark, sf_dir):
    prof = runs.application_profile_clusters(spark, sf_dir)
    apps = runs.application_timeline(spark, sf_dir).count()
    rows = prof.collect()
    assert len(rows) == apps
    assert len({r.application_id for r in rows}) == apps
    assert 1 <= len({r.profile for r in rows}) <= 4
