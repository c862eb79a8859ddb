"""Slow jobs and tasks, core-hours, error triage and repeated reads: against DuckDB, and on small rows."""

from __future__ import annotations

import json
import random

import pytest

from loglens import runs
from loglens.operators import event_logs, input_reads, job_runs, triage

from tests.oracle import assert_same_rows

CASES = [
    (runs.straggler_causes, job_runs.STRAGGLER_CAUSES_SQL),
    (runs.recurring_job_slowdowns, job_runs.RECURRING_JOB_SLOWDOWNS_SQL),
    (runs.core_hours_by_user, job_runs.CORE_HOURS_BY_USER_SQL),
    (runs.application_error_triage, triage.APPLICATION_ERROR_TRIAGE_SQL),
    (runs.input_reread_volume, input_reads.INPUT_REREAD_VOLUME_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_duckdb(spark, request, which, run, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(run(spark, data_dir), sql, data_dir)


def test_lower_medians(spark):
    rng = random.Random(5)
    groups = {g: [rng.randrange(20) for _ in range(n)] for g, n in {"a": 1, "b": 2, "c": 301, "d": 800}.items()}
    rows = [(g, v) for g, own in groups.items() for v in own] + [("a", None), (None, 3)]
    found = job_runs.lower_medians(spark.createDataFrame(rows, "g string, v long"), "g", "v").collect()
    assert sorted(map(tuple, found)) == [(g, sorted(own)[(len(own) - 1) // 2]) for g, own in groups.items()]


def test_bytes_read_again_whatever_the_overlap(spark):
    rng = random.Random(2)
    splits = [("s3://a/x:y", rng.randrange(200), rng.randrange(12)) for _ in range(60)] + [("b", 10, 0), ("c", 0, 5), ("c", 5, 5), ("c", 1, 2)]
    rows = [(f"application_1_000{i % 3}/c", i, f"Input split: {p}:{s}+{n}") for i, (p, s, n) in enumerate(splits)]
    lines = spark.createDataFrame(rows + rows[:9], "file_path string, line_no int, value string")
    found = {r.location: (r.splits, r.bytes_read, r.distinct_bytes, r.reread_bytes) for r in input_reads.input_reread_volume(lines).collect()}
    for name in {p for p, _, _ in splits}:
        own = [(s, n) for p, s, n in splits if p == name]
        read, distinct = sum(n for _, n in own), len({b for s, n in own for b in range(s, s + n)})
        assert found[name] == (len(own), read, distinct, read - distinct)


def test_core_hours_are_split_at_the_turn_of_a_month(spark):
    hour, march = 3_600_000, 1_677_628_800_000  # 2023-03-01 00:00 UTC
    events = [  # made up for the test
        {"Event": "SparkListenerApplicationStart", "Timestamp": march - 3 * hour, "User": "ann"},
        {"Event": "SparkListenerExecutorAdded", "Timestamp": march - 2 * hour, "Executor ID": "1", "Executor Info": {"Total Cores": 4}},
        {"Event": "SparkListenerExecutorAdded", "Timestamp": march + 1 * hour, "Executor ID": "2", "Executor Info": {"Total Cores": 2}},
        {"Event": "SparkListenerTaskEnd", "Task Info": {"Finish Time": march + 3 * hour}, "Task Metrics": {"Executor Run Time": 2 * hour}},
    ]
    rows = [("events/application_1_0001/events_1", i, json.dumps(e)) for i, e in enumerate(events)]
    lines = spark.createDataFrame(rows + rows[1:3], "file_path string, line_no long, value string")
    found = job_runs.core_hours_by_user(lines, event_logs.task_ends(lines)).collect()
    assert sorted(map(tuple, found)) == [("2023-02", "ann", 8.0, 0.0), ("2023-03", "ann", 16.0, 2.0)]
