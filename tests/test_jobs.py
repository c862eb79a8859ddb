"""Batch jobs: outputs are written, read back unchanged, and agree with the queries."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

from loglens.operators import daily, levels, usage
from loglens.plans import jobs
from loglens.sources import tables
from loglens.sources.text_logs import scan_text_logs

from tests.oracle import assert_same_rows, duck


def _out(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="loglens-job-"), name)


def _text(path: str) -> list[str]:
    (part,) = glob.glob(os.path.join(path, "part-*"))
    with open(part, encoding="utf-8") as f:
        return f.read().splitlines()


def test_log_level_job(spark, sf_dir):
    out = _out("levels")
    counts = jobs.log_level_job(spark, tables.log_lines(spark, sf_dir), out)
    assert_same_rows(counts, levels.LEVEL_COUNTS_SQL, sf_dir)
    summary = _text(f"{out}/summary.txt")
    assert summary[0].startswith("Total log lines processed: ")
    assert summary[4] == "Log level distribution:"
    sample = spark.read.option("header", True).csv(f"{out}/sample.csv").collect()
    assert len(sample) == 10
    assert all(s.log_level in levels.__dict__.get("LEVEL_WORDS", ("INFO", "WARN", "ERROR", "DEBUG")) for s in sample)


def test_cluster_usage_job_round_trip(spark, odd_dir):
    out = _out("usage")
    timeline = jobs.cluster_usage_job(spark, tables.log_lines(spark, odd_dir), out)
    # Read back from CSV: identifiers stay strings with zeros, '' stays ''.
    assert_same_rows(timeline, usage.APPLICATION_TIMELINE_SQL, odd_dir)
    stats = _text(f"{out}/stats.txt")
    assert stats[0].startswith("Total unique clusters: ")


def test_duration_profile_job_uses_saved_timeline(spark, sf_dir):
    from loglens.operators import distributions

    usage_out = _out("usage")
    jobs.cluster_usage_job(spark, tables.log_lines(spark, sf_dir), usage_out)
    hist = jobs.duration_profile_job(spark, f"{usage_out}/timeline.csv", _out("profile"))
    plan = hist._jdf.queryExecution().optimizedPlan().toString()
    assert "container_log_lines" not in plan
    assert_same_rows(hist, distributions.DURATION_HISTOGRAM_SQL, sf_dir, rel=1e-7)


def test_daily_trip_summary_job(spark, sf_dir):
    out = _out("daily")
    result = jobs.daily_trip_summary_job(spark, tables.trips(spark, sf_dir), out)
    exact = {tuple(r[:3]): r for r in duck(sf_dir).execute(daily.DAILY_TRIP_METRICS_EXACT_SQL).fetchall()}
    rows = result.collect()
    assert len(rows) == len(exact)
    keys = [(r.dt_year, r.dt_month, r.dt_day) for r in rows]
    assert keys == sorted(keys, reverse=True)
    for r in rows:
        e = exact[(r.dt_year, r.dt_month, r.dt_day)]
        assert r.num_trips == e[3] and r.max_mta_tax == e[5] and r.min_tip_amount == e[7]
        assert r.mean_passenger_count == e[8]
        assert r.q95_fare_amount == e[6]  # the sketch is exact at these sizes (rank error < 1)
    summary = _text(f"{out}/summary.txt")
    assert summary[0].startswith("Total rows read: ")
    assert summary[2] == f"Days with data: {len(exact)}"


def test_scan_text_logs_reads_files_with_paths(spark):
    root = tempfile.mkdtemp(prefix="loglens-text-")
    app = os.path.join(root, "application_1700000000001_0007")
    os.makedirs(app)
    # Made-up log lines for the test, including a CSV-hostile one and a blank one.
    with open(os.path.join(app, "container_1700000000001_0007_01_000001.log"), "w") as f:
        f.write('24/01/02 03:04:05 INFO a.B: ok\n\n24/01/02 03:04:06 WARN a.B: x, "y"\n')
    open(os.path.join(app, "container_1700000000001_0007_01_000002.log"), "w").close()
    lines = scan_text_logs(spark, root)
    rows = lines.collect()
    assert len(rows) == 3
    assert all("application_1700000000001_0007" in r.file_path for r in rows)
    timeline = usage.application_timeline(lines).collect()
    assert [(t.cluster_id, t.app_number) for t in timeline] == [("1700000000001", "0007")]


def test_scan_text_logs_lists_many_folders_in_a_task(spark, tmp_path):
    context, key = spark.sparkContext, "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    most, before = 16 * context.defaultParallelism, spark.conf.get(key)
    for i in range(most + 40):
        (tmp_path / f"app {i}").mkdir()
        (tmp_path / f"app {i}" / "x.log").write_text(f"{i}\n")
    context.setLocalProperty("spark.jobGroup.id", str(tmp_path))
    try:
        lines = scan_text_logs(spark, str(tmp_path))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(str(tmp_path)) for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) <= most
    assert sorted(int(r.value) for r in lines.collect()) == list(range(most + 40))
    assert spark.conf.get(key) == before


def test_scan_text_logs_missing_path_fails(spark):
    with pytest.raises(Exception):
        scan_text_logs(spark, "/nonexistent/loglens/path/*.log").count()


def test_command_line_runs_jobs(spark, small_dir):
    from loglens.__main__ import main

    out = _out("cli")
    assert main(["cluster-usage", "--lines-table", os.path.join(small_dir, "container_log_lines.parquet"),
                 "--out", f"{out}/usage"]) == 0
    assert main(["duration-profile", "--timeline", f"{out}/usage/timeline.csv", "--out", f"{out}/profile"]) == 0
    assert main(["daily-trips", "--trips", os.path.join(small_dir, "taxi_trips.parquet"), "--out", f"{out}/daily"]) == 0
    assert main(["ingest", "--lines-table", os.path.join(small_dir, "container_log_lines.parquet"),
                 "--store", f"{out}/store"]) == 0
    assert _text(f"{out}/daily/summary.txt")[0].startswith("Total rows read: ")
