"""Small hand-built tables with the awkward cases each analysis must handle.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from loglens.operators import daily, distributions, levels, reports, usage

LINE_SCHEMA = "file_path string, line_no int, value string"
A = "logs/application_1700000000001_0001/container_1700000000001_0001_01_000001.log"
B = "logs/application_1700000000002_0002/container_1700000000002_0002_01_000002.log"
C = "logs/application_1700000000003_0003/container_1700000000003_0003_01_000001.log"
NM = "logs/nodemanager/yarn-nodemanager.log"


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        (A, 1, "24/01/01 23:59:58 INFO a.B: start"),
        (A, 2, ""),
        (A, 3, "24/01/02 00:00:03 WARN a.B: after midnight"),
        (A, 4, "24/01/02 00:00:60 INFO a.B: leap second is untimed"),
        (B, 1, "24/01/05 10:00:00 ERROR x.Y: boom"),
        (B, 2, "\tat org.example.Foo.bar(Foo.java:1)"),
        (C, 1, "24/01/06 10:00:00 INFO c.D: one second only"),
        (NM, 1, "24/01/07 08:00:00 INFO nm.NodeManager: no application here"),
        (NM, 1, "24/01/07 08:00:00 INFO nm.NodeManager: no application here"),
    ]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_timeline_edges(lines):
    got = {r.application_id: r for r in usage.application_timeline(lines).collect()}
    a = got["application_1700000000001_0001"]
    assert (a.start_time, a.end_time) == (dt.datetime(2024, 1, 1, 23, 59, 58), dt.datetime(2024, 1, 2, 0, 0, 3))
    assert a.app_number == "0001" and a.cluster_id == "1700000000001"
    assert got[""].cluster_id == "" and got[""].app_number == ""
    assert len(got) == 4


def test_tied_clusters_rank_by_id(lines):
    ranks = [(r.rank, r.cluster_id) for r in usage.cluster_summary(usage.application_timeline(lines)).orderBy("rank").collect()]
    assert ranks == [(1, ""), (2, "1700000000001"), (3, "1700000000002"), (4, "1700000000003")]


def test_daily_usage_splits_midnight(lines):
    rows = {(r.cluster_id, r.day): r for r in usage.cluster_daily_usage(usage.application_timeline(lines)).collect()}
    d1 = rows[("1700000000001", dt.date(2024, 1, 1))]
    d2 = rows[("1700000000001", dt.date(2024, 1, 2))]
    assert d1.started_apps == 1 and d2.started_apps == 0
    assert math.isclose(d1.app_hours, 2 / 3600) and math.isclose(d2.app_hours, 3 / 3600)
    zero = rows[("1700000000003", dt.date(2024, 1, 6))]
    assert zero.active_apps == 1 and zero.app_hours == 0.0


def test_levels_on_edges(lines):
    totals = levels.level_totals(lines).first()
    assert (totals.total_lines, totals.levelled_lines, totals.distinct_levels) == (9, 7, 3)
    pct = {r.log_level: r.percent for r in levels.level_percentages(lines).collect()}
    assert math.isclose(sum(pct.values()), 100.0)


def test_empty_input(spark):
    empty = spark.createDataFrame([], LINE_SCHEMA)
    t = levels.level_totals(empty).collect()
    assert [(r.total_lines, r.levelled_lines, r.distinct_levels) for r in t] == [(0, 0, 0)]
    assert levels.level_percentages(empty).count() == 0
    u = usage.usage_totals(usage.application_timeline(empty)).collect()
    assert [(r.total_clusters, r.total_applications, r.avg_apps_per_cluster) for r in u] == [(0, 0, 0.0)]
    lines = [r.line for r in reports.usage_report(usage.usage_totals(usage.application_timeline(empty)),
                                                   usage.cluster_summary(usage.application_timeline(empty))).orderBy("line_no").collect()]
    assert lines[2] == "Average applications per cluster: 0.00"


def _durations(spark, values):
    rows = [(f"c{i % 2}", f"app{i}", float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "cluster_id string, application_id string, duration_sec double")


def test_histogram_single_value_and_all_equal(spark):
    one = distributions.duration_histogram(_durations(spark, [100])).collect()
    assert [(r.bin, r["count"]) for r in one] == [(1, 1)]
    same = distributions.duration_histogram(_durations(spark, [10, 10, 10, 10])).collect()
    assert sum(r["count"] for r in same) == 4 and {r.bin for r in same} == {1}
    assert distributions.duration_kde(_durations(spark, [10, 10, 10, 10])).count() == 0


def test_histogram_top_edge_and_nonpositive(spark):
    rows = distributions.duration_histogram(_durations(spark, [1, 10, 100, 1000, 0, -5])).collect()
    assert sum(r["count"] for r in rows) == 4
    # n = 4 gives ceil(log2 4) + 1 = 3 bins over [0, 3]; 1000 s sits on the top edge.
    top = max(rows, key=lambda r: r.bin)
    assert top.bin == 3 and math.isclose(top.upper_sec, 1000.0)


def test_kde_integrates_to_one(spark):
    values = [30, 45, 60, 300, 500, 900, 1200, 4000, 7000, 20000]
    rows = sorted(distributions.duration_kde(_durations(spark, values)).where("cluster_id = 'c0'").collect(),
                  key=lambda r: r.grid_index)
    assert len(rows) == 200
    xs = [math.log10(r.duration_sec) for r in rows]
    area = sum((xs[i + 1] - xs[i]) * (rows[i].density + rows[i + 1].density) / 2 for i in range(199))
    assert abs(area - 1.0) < 0.02


TRIP_SCHEMA = (
    "tpep_pickup_datetime timestamp_ntz, trip_distance double, mta_tax double, fare_amount double, "
    "tip_amount double, passenger_count double"
)


def test_daily_edges(spark):
    rows = [
        (None, 1.0, 0.5, 10.0, 1.0, 1.0),
        (dt.datetime(2020, 12, 31, 23, 59, 59), 1.0, 0.5, 10.0, 1.0, 1.0),
        (dt.datetime(2021, 1, 1, 0, 0, 0), 2.0, 0.5, 12.0, -1.5, None),
        (dt.datetime(2021, 1, 1, 5, 0, 0), 4.0, 0.5, 14.0, 2.0, None),
        (dt.datetime(2021, 12, 31, 23, 59, 59), 3.0, 0.5, 9.0, 0.0, 2.0),
        (dt.datetime(2021, 12, 31, 23, 0, 0), 3.0, 0.5, 11.0, 0.0, 3.0),
        (dt.datetime(2022, 1, 1, 0, 0, 0), 1.0, 0.5, 10.0, 1.0, 1.0),
    ]
    trips = spark.createDataFrame(rows, TRIP_SCHEMA)
    got = {(r.dt_month, r.dt_day): r for r in daily.daily_trip_metrics(trips, exact_percentile=True).collect()}
    assert set(got) == {(1, 1), (12, 31)}
    jan1 = got[(1, 1)]
    assert jan1.num_trips == 2 and jan1.mean_passenger_count is None and jan1.min_tip_amount == -1.5
    assert got[(12, 31)].mean_passenger_count == 3  # ceil(2.5)
    counts = daily.row_counts(trips).first()
    assert (counts.total_rows, counts.year_rows) == (7, 4)
    report = [r.line for r in reports.daily_top5_report(daily.daily_trip_metrics(trips, exact_percentile=True))
              .orderBy("line_no").collect()]
    assert report[0] == "Year: 2021, Month: 12, Day: 31"
    assert "  Min Tip: $-1.50" in report and "  Avg Passengers: nan" in report


def test_period_totals_real_dates_and_empty(spark):
    daily_rows = spark.createDataFrame(
        [(2021, 6, 30, 3), (2021, 1, 31, 1)], "dt_year int, dt_month int, dt_day int, num_trips bigint"
    )
    r = daily.period_totals(daily_rows).first()
    assert (r.first_date, r.last_date, r.total_trips, r.mean_trips_per_day) == (
        dt.date(2021, 1, 31), dt.date(2021, 6, 30), 4, 2.0)
    e = daily.period_totals(daily_rows.where(F.lit(False))).first()
    assert (e.days, e.total_trips, e.first_date, e.mean_trips_per_day) == (0, 0, None, None)


def test_top_k_days_and_preview(spark):
    rows = [(2021, m, d, m * 100 + d) for m in (1, 2) for d in (1, 2, 3)]
    daily_rows = spark.createDataFrame(rows, "dt_year int, dt_month int, dt_day int, num_trips bigint")
    top = [(r.dt_month, r.dt_day) for r in daily.top_k_days(daily_rows, 4).collect()]
    assert top == [(2, 3), (2, 2), (2, 1), (1, 3)]
    first = daily.first_rows(daily_rows, 2, order=["num_trips"]).collect()
    assert [r.num_trips for r in first] == [101, 102]


def test_level_tokens_adjacent_and_embedded(spark):
    rows = [("f", 1, "ERRORERROR WARNING"), ("f", 2, "INFOWARN DEBUGGER info"), ("f", 3, "none here")]
    got = {r.level_token: (r.occurrences, r.lines) for r in
           levels.level_token_counts(spark.createDataFrame(rows, LINE_SCHEMA)).collect()}
    assert got == {"ERROR": (2, 1), "WARN": (2, 2), "INFO": (1, 1), "DEBUG": (1, 1)}
