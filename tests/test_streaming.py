"""Streaming jobs: any batch split and a restart give the batch results."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from loglens.operators import levels, usage
from loglens.sources import tables
from loglens.streaming import logs as log_streams
from loglens.streaming import trips as trip_streams

from tests.oracle import assert_same_rows




def _deliver(df, folder: str, parts: int, key) -> list:
    """Split ``df`` into ``parts`` groups by ``key`` to be landed one after another."""
    bucket = F.abs(F.xxhash64(key)) % parts
    return [df.where(bucket == i) for i in range(parts)]


@pytest.fixture(scope="module")
def landed_logs(spark, odd_dir):
    land = tempfile.mkdtemp(prefix="loglens-land-")
    deliveries = _deliver(tables.log_lines(spark, odd_dir), land, 3, F.col("file_path"))
    return land, deliveries


def _land(df, land: str, i: int) -> None:
    df.coalesce(1).write.parquet(f"{land}/delivery-{i}")


def test_level_counts_survive_restart(spark, odd_dir):
    land = tempfile.mkdtemp(prefix="loglens-land-") + "/in"
    work = tempfile.mkdtemp(prefix="loglens-work-")
    parts = _deliver(tables.log_lines(spark, odd_dir), land, 3, F.col("file_path"))
    # Deliveries land as separate files; the query is stopped after each.
    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("append").parquet(land)
        result = log_streams.streaming_level_counts(spark, land, work, max_files_per_trigger=1)
    assert_same_rows(result, levels.LEVEL_COUNTS_SQL, odd_dir)


def test_error_windows_and_timeline(spark, odd_dir):
    land = tempfile.mkdtemp(prefix="loglens-land-") + "/in"
    work = tempfile.mkdtemp(prefix="loglens-work-")
    for part in _deliver(tables.log_lines(spark, odd_dir), land, 4, F.col("line_no")):
        part.coalesce(1).write.mode("append").parquet(land)
    windows = log_streams.streaming_error_windows(spark, land, work, max_files_per_trigger=1)
    assert_same_rows(windows, log_streams.ERROR_WINDOWS_SQL, odd_dir)
    timeline = log_streams.streaming_application_timeline(spark, land, work, max_files_per_trigger=1)
    assert_same_rows(timeline, usage.APPLICATION_TIMELINE_SQL, odd_dir)


def test_daily_trip_counts_with_late_months(spark, odd_dir):
    trips = tables.trips(spark, odd_dir)
    land = tempfile.mkdtemp(prefix="loglens-land-") + "/in"
    work = tempfile.mkdtemp(prefix="loglens-work-")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in trips.schema.fields)
    months = sorted(r.source_month for r in trips.select("source_month").distinct().collect())
    for m in months[:6]:
        trips.where(F.col("source_month") == m).coalesce(1).write.mode("append").parquet(land)
    trip_streams.streaming_daily_trip_counts(spark, land, schema, work, max_files_per_trigger=2)
    for m in months[6:]:
        trips.where(F.col("source_month") == m).coalesce(1).write.mode("append").parquet(land)
    result = trip_streams.streaming_daily_trip_counts(spark, land, schema, work, max_files_per_trigger=2)
    assert_same_rows(result, trip_streams.DAILY_TRIP_COUNTS_SQL, odd_dir)


@pytest.mark.parametrize("files", [1, 5])
def test_watermark_counts_all_trips_on_time(spark, files):
    """Invented deliveries: late trips and pickups after their delivery month must not count."""
    land = tempfile.mkdtemp(prefix="loglens-land-") + "/in"
    work = tempfile.mkdtemp(prefix="loglens-work-")
    schema = "tpep_pickup_datetime timestamp_ntz, source_month string"
    for month in (1, 2, 3):
        rows = [(dt.datetime(2021, month, day, 12), f"2021-{month:02d}") for day in range(1, 29) for _ in range(day % 3 + 1)]
        rows += [(dt.datetime(2029, 1, 1), f"2021-{month:02d}"), (None, f"2021-{month:02d}")]
        rows += [(dt.datetime(2021, 1, 5), "2021-03")] * (month == 3)
        spark.createDataFrame(rows, schema).repartition(files).write.mode("append").parquet(land)
        out = trip_streams.streaming_trip_watermark_daily(spark, land, schema, work, state_partitions=2)
    found = {r.pickup_date: r.trips for r in out.collect()}
    expected = {dt.date(2021, m, d): d % 3 + 1 for m in (1, 2, 3) for d in range(1, 29)}
    assert found == {day: n for day, n in expected.items() if day < dt.date(2021, 3, 27)}


def test_state_partitions_leave_session_setting(spark, odd_dir):
    land = tempfile.mkdtemp(prefix="loglens-land-") + "/in"
    work = tempfile.mkdtemp(prefix="loglens-work-")
    tables.log_lines(spark, odd_dir).coalesce(1).write.parquet(land)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    result = log_streams.streaming_level_counts(spark, land, work, state_partitions=3)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert_same_rows(result, levels.LEVEL_COUNTS_SQL, odd_dir)
