"""Event logs against DuckDB, and lines that are no complete object."""

from __future__ import annotations

import pytest

from loglens import runs
from loglens.operators import event_logs
from loglens.plans.event_ingest import ingest_event_logs
from loglens.session import fresh_dir

from tests.oracle import assert_same_rows

CASES = [
    (runs.event_log_ingest, event_logs.EVENT_LOG_INGEST_SQL),
    (runs.stage_bottlenecks, event_logs.STAGE_BOTTLENECKS_SQL),
    (runs.shuffle_bytes_by_application, event_logs.SHUFFLE_BYTES_SQL),
    (runs.executor_sizing_advice, event_logs.EXECUTOR_SIZING_SQL),
    (runs.errors_by_running_stage, event_logs.ERRORS_BY_RUNNING_STAGE_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_duckdb(spark, request, which, run, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(run(spark, data_dir), sql, data_dir)


def test_only_complete_objects_are_read(spark):
    end = '{"Event":"SparkListenerTaskEnd","Stage ID":7'  # made up for the test, like all lines here
    good = [f"{end}}}", f" {end} , \"Task Info\" : null }}\r", f'{end},"Task Metrics":{{"Input Metrics":{{"Bytes Read":5000000000}}}}}}']
    bad = [
        end, f"{end}}}]", f"{end}}}}}", f"{end}}} {end}}}", f"{end}}},{end}}}", f"{end}}}x", f"[{end}}}]", "", " ", "null", "7",
        end.replace('"', "'") + "}", f'{end},"Task Metrics":{{"Input Metrics":{{"Bytes Read":5',
    ]
    other = ['{"Event":"SparkListenerLogStart"}', "{}", '{"event":"SparkListenerTaskEnd"}', '{"Event":"x","text":"SparkListenerTaskEnd"}']
    path = "events/application_1_0002/events_1"
    rows = [(path, i, v) for i, v in enumerate(good + bad + other)]
    lines = spark.createDataFrame(rows + rows[:4], "file_path string, line_no long, value string")
    found = ingest_event_logs(spark, lines, fresh_dir(spark, "test_events"))
    tasks = {r.line_no: r for r in found.tasks().collect()}
    assert sorted(tasks) == [0, 1, 2] and {(r.stage_id, r.application_id) for r in tasks.values()} == {(7, "application_1_0002")}
    assert tasks[2].input_bytes == 5_000_000_000 and tasks[1].task_id is None
    assert sorted((r.line_no, r.value) for r in found.quarantine().collect()) == [(i + 3, v) for i, v in enumerate(bad)]


def test_errors_and_stages_meet_whatever_the_buckets(spark):
    parsed = spark.createDataFrame(
        [("f", i, "a", f"2023-03-12 0{h}:{m:02}:00", "ERROR") for i, (h, m) in enumerate([(1, 0), (2, 30), (4, 59), (9, 9)])]
        + [("f", 9, "b", "2023-03-12 01:00:00", "ERROR")],
        "file_path string, line_no int, application_id string, log_time string, log_level string",
    ).withColumn("log_time", event_logs.F.col("log_time").cast("timestamp_ntz"))
    base = 1_678_579_200_000  # 2023-03-12 00:00 UTC
    stages = spark.createDataFrame(
        [("a", 1, base, base + 2 * 3_600_000), ("a", 2, base + 3_600_999, base + 3_600_999), ("a", 2, base + 3_601_000, base + 3_700_000),
         ("a", 3, base + 4 * 3_600_000, None), ("b", 4, base + 3_601_000, None), ("c", 5, 0, None)],
        "application_id string, stage_id long, started_ms long, ended_ms long",
    )
    expected = {(0, 1), (0, 2), (1, None), (2, 3), (3, 3), (9, None)}
    for bucket in (1000, 60_000, 3_600_000, 10**10):
        found = event_logs.errors_by_running_stage(parsed, stages, bucket_ms=bucket).collect()
        assert len(found) == len(expected) and {(r.line_no, r.stage_id) for r in found} == expected
    moved = event_logs.errors_by_running_stage(parsed, stages, time_zone="Asia/Tokyo").collect()  # nine hours earlier
    assert {(r.line_no, r.stage_id) for r in moved} == {(0, None), (1, None), (2, None), (3, 1), (9, None)}
