"""Duration distributions agree with DuckDB; reports match Python's own formatting."""

from __future__ import annotations

import math

import pytest

from loglens import runs
from loglens.operators import daily, distributions, levels, usage

from tests.oracle import assert_same_rows, duck

CASES = [
    (runs.duration_histogram, distributions.DURATION_HISTOGRAM_SQL),
    (runs.duration_kde, distributions.DURATION_KDE_SQL),
    (runs.busiest_cluster_durations, distributions.BUSIEST_CLUSTER_DURATIONS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_duckdb(spark, request, which, run, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(run(spark, data_dir), sql, data_dir, rel=1e-7)


def test_histogram_counts_sum_to_positive_durations(spark, sf_dir):
    n = runs.application_duration(spark, sf_dir).where("duration_sec > 0").count()
    total = sum(r["count"] for r in runs.duration_histogram(spark, sf_dir).collect())
    assert total == n


def test_sturges_bins_exact_for_powers_of_two(spark):
    from pyspark.sql import functions as F

    rows = spark.range(1, 70).select("id", distributions.sturges_bins(F.col("id").cast("double")).alias("b")).collect()
    for r in rows:
        assert r.b == math.ceil(math.log2(r.id) - 1e-12) + 1 if r.id > 1 else r.b == 1


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_level_report_lines(spark, request, which):
    data_dir = request.getfixturevalue(which)
    con = duck(data_dir)
    total, levelled, distinct = con.execute(levels.LEVEL_TOTALS_SQL).fetchall()[0]
    counts = con.execute(levels.LEVEL_COUNTS_SQL + " ORDER BY 2 DESC, 1").fetchall()
    expected = [
        f"Total log lines processed: {total}",
        f"Total lines with log levels: {levelled}",
        f"Unique log levels found: {distinct}",
        "",
        "Log level distribution:",
    ] + [f"  {lvl:<5} : {c:>10} ({c / levelled * 100:6.2f}%)" for lvl, c in counts]
    got = [r.line for r in runs.level_report(spark, data_dir).orderBy("line_no").collect()]
    assert got == expected


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_usage_report_lines(spark, request, which):
    data_dir = request.getfixturevalue(which)
    con = duck(data_dir)
    clusters, apps, mean = con.execute(usage.USAGE_TOTALS_SQL).fetchall()[0]
    rows = con.execute(usage.CLUSTER_SUMMARY_SQL + " ORDER BY rank").fetchall()
    expected = [
        f"Total unique clusters: {clusters}",
        f"Total applications: {apps}",
        f"Average applications per cluster: {mean:.2f}",
        "",
        "Most heavily used clusters:",
    ] + [f"  Cluster {r[1]}: {r[2]} applications" for r in rows]
    got = [r.line for r in runs.usage_report(spark, data_dir).orderBy("line_no").collect()]
    assert got == expected


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_daily_top5_report_lines(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = duck(data_dir).execute(
        daily.DAILY_TRIP_METRICS_EXACT_SQL + " ORDER BY 1 DESC, 2 DESC, 3 DESC LIMIT 5"
    ).fetchall()
    expected = []
    for y, m, d, n, dist, tax, q95, tip, pax in rows:
        expected += [
            f"Year: {y}, Month: {m:02d}, Day: {d:02d}",
            f"  Trips: {n:,}",
            f"  Avg Distance: {dist:.2f} miles",
            f"  Max MTA Tax: ${tax:.2f}",
            f"  95th Percentile Fare: ${q95:.2f}",
            f"  Min Tip: ${tip:.2f}",
            f"  Avg Passengers: {float('nan') if pax is None else pax:.0f}",
            "-" * 40,
        ]
    got = [r.line for r in runs.daily_top5_report(spark, data_dir).orderBy("line_no").collect()]
    assert got == expected
