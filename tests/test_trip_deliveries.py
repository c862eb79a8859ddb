"""Monthly trip files that are missing or damaged, and a summary that grows with them.

The small trip tables and the damage are made up for the tests.
"""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from loglens import __main__ as cli
from loglens.operators import daily
from loglens.plans import fare_sketches
from loglens.plans.daily_refresh import DailySummary
from loglens.sources import tables, trip_files

from tests.oracle import rows_of


@pytest.fixture
def template(spark, small_dir, tmp_path):
    """Files of January to June; March is cut, April's inside is overwritten, May is empty, June is missing."""
    trips = tables.trips(spark, small_dir)
    for month in ("2021-01", "2021-02", "2021-03", "2021-04", "2021-05", "2022-01"):
        rows = trips.where(F.col("source_month") == month) if month != "2021-05" else trips.limit(0)
        rows.coalesce(1).write.parquet(f"{tmp_path}/parts/{month}")
        part, = [f for f in os.listdir(f"{tmp_path}/parts/{month}") if f.endswith(".parquet")]
        data = bytearray(open(f"{tmp_path}/parts/{month}/{part}", "rb").read())
        if month == "2021-03":
            data = data[: len(data) // 2]
        if month == "2021-04":
            data[100 : len(data) // 2] = b"\xff" * (len(data) // 2 - 100)  # the footer stays whole
        with open(f"{tmp_path}/trips_{month}.parquet", "wb") as f:
            f.write(data)
    return f"{tmp_path}/trips_{{ym}}.parquet"


def test_each_file_is_judged_alone(spark, small_dir, template, capsys):
    sizes = {r.source_month: r["count"] for r in tables.trips(spark, small_dir).groupBy("source_month").count().collect()}
    found = {r.month: r for r in trip_files.delivery_audit(spark, template, 2021).collect()}
    state = {m: (r.status, r.rows) for m, r in found.items()}
    assert state == {
        "2021-01": ("readable", sizes["2021-01"]), "2021-02": ("readable", sizes["2021-02"]),
        "2021-03": ("unreadable", None), "2021-04": ("unreadable", None), "2021-05": ("readable", 0),
        **{f"2021-{m:02}": ("missing", None) for m in range(6, 13)}, "2022-01": ("readable", sizes["2022-01"]),
    }
    assert all((r.reason is not None) == (r.status == "unreadable") for r in found.values())
    counts, failures = trip_files.file_row_counts(spark, template)
    assert {r.source_month: r.rows for r in counts.collect()} == {m: n for m, (_, n) in state.items() if n is not None}
    assert {r.source_month for r in failures.collect()} == {"2021-03", "2021-04"}
    assert cli.main(["audit-trips", "--trips", template]) == 0
    assert "unreadable" in capsys.readouterr().out


def test_daily_job_reads_the_chosen_months(spark, small_dir, template, tmp_path):
    assert cli.main(["daily-trips", "--trips", template, "--months", "2021-01", "2021-02", "--out", f"{tmp_path}/out"]) == 0
    rows = tables.trips(spark, small_dir).where("source_month IN ('2021-01', '2021-02')").count()
    summary = [r.value for r in spark.read.text(f"{tmp_path}/out/summary.txt").collect()]
    assert f"Total rows read: {rows}" in summary


def test_refresh_equals_a_full_run_and_leaves_other_files(spark, small_dir, tmp_path):
    trips = tables.trips(spark, small_dir)
    summary = DailySummary(spark, f"{tmp_path}/summary")
    seen: dict[str, float] = {}
    arrived = []
    for first, last in (("2021-01", "2021-04"), ("2021-05", "2021-05"), ("2021-06", "2022-12")):
        new = trips.where(F.col("source_month").between(first, last))
        arrived.append(new)
        every = arrived[0]
        for more in arrived[1:]:
            every = every.union(more)
        version = summary.refresh(every, arrived=new if len(arrived) > 1 else None)
        touched = {tuple(r) for r in daily.with_date_parts(daily.trips_in_year(new)).select(*daily.DAY_KEYS).distinct().collect()}
        current = summary.current()
        assert {tuple(r)[:3] for r in current.where(F.col("version") == version).collect()} == touched
        found = rows_of([r.asDict() for r in current.collect()], daily.DAILY_COLUMNS)
        full = rows_of([r.asDict() for r in daily.daily_trip_metrics(every).collect()], daily.DAILY_COLUMNS)
        assert sorted(found) == sorted(full)
        files = {f"{d}/{f}": os.stat(f"{d}/{f}").st_mtime for d, _, fs in os.walk(f"{tmp_path}/summary") for f in fs}
        assert seen.items() <= files.items()
        seen = files
    assert summary.refresh(every, arrived=trips.limit(0)) > version  # nothing arrived, nothing changes
    assert sorted(rows_of([r.asDict() for r in summary.current().collect()], daily.DAILY_COLUMNS)) == sorted(full)


def test_fare_ranges_from_sketches(spark, tmp_path):
    fares = spark.range(60_000).select(
        F.expr("TIMESTAMP_NTZ '2021-02-27 00:00:00' + make_dt_interval(id % 5, 7)").alias(daily.PICKUP),
        F.concat(F.lit("2021-0"), F.col("id") % 3 + 2).alias("source_month"), ((F.col("id") * 7919) % 10_007 / 4).alias("fare_amount"),
    )
    late = fares.limit(5).withColumn(daily.PICKUP, F.lit(None).cast("timestamp_ntz"))
    saved = fare_sketches.save_fare_sketches(fares.union(late), f"{tmp_path}/sketches")
    ranges = [(date(2021, 2, 27), date(2021, 2, 27)), (date(2021, 2, 28), date(2021, 3, 2)), (date(2020, 1, 1), date(2022, 1, 1)), (date(2021, 5, 1), date(2021, 5, 9))]
    found = {(r.first_day, r.last_day): r for r in fare_sketches.fare_quantiles(spark, saved, ranges).collect()}
    assert set(found) == set(ranges)
    rows = [(r[0].date(), r[2]) for r in fares.collect()]
    for first, last in ranges:
        own, r = sorted(v for d, v in rows if first <= d <= last), found[first, last]
        assert r.trips == len(own)
        for q, value in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            if not own:
                assert value is None
                continue
            ranks = [i for i, v in enumerate(own, 1) if v == value]
            assert ranks and min(abs(i - q * len(own)) for i in ranks) <= 0.005 * len(own) + 1


def test_calendar_ranges():
    ranges = fare_sketches.calendar_ranges(2024)
    assert len(ranges) == 17 and (date(2024, 2, 1), date(2024, 2, 29)) in ranges and (date(2024, 1, 1), date(2024, 12, 31)) in ranges
