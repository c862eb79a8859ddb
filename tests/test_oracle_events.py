"""Event extraction agrees with its DuckDB statements; sketches stay in bounds."""

from __future__ import annotations


import pytest

from loglens import runs
from loglens.operators import events

from tests.oracle import assert_same_rows, duck

CASES = [
    (runs.executor_resource_requests, events.EXECUTOR_RESOURCE_REQUESTS_SQL),
    (runs.task_durations, events.TASK_DURATIONS_SQL),
    (runs.stage_task_skew, events.STAGE_TASK_SKEW_SQL),
    (runs.input_split_volume, events.INPUT_SPLIT_VOLUME_SQL),
    (runs.python_runner_timings, events.PYTHON_RUNNER_TIMINGS_SQL),
    (runs.memory_block_usage, events.MEMORY_BLOCK_USAGE_SQL),
    (runs.containers_per_host, events.CONTAINERS_PER_HOST_SQL),
    (runs.application_outcomes, events.APPLICATION_OUTCOMES_SQL),
    (runs.lost_tasks_by_host, events.LOST_TASKS_BY_HOST_SQL),
    (runs.failed_container_exits, events.FAILED_CONTAINER_EXITS_SQL),
    (runs.stage_completion_times, events.STAGE_COMPLETION_TIMES_SQL),
    (runs.shuffle_fetch_volume, events.SHUFFLE_FETCH_VOLUME_SQL),
    (runs.broadcast_read_times, events.BROADCAST_READ_TIMES_SQL),
    (runs.task_exceptions_by_stage, events.TASK_EXCEPTIONS_BY_STAGE_SQL),
    (runs.slow_python_workers, events.SLOW_PYTHON_WORKERS_SQL),
    (runs.executor_allocation_progress, events.EXECUTOR_ALLOCATION_PROGRESS_SQL),
    (runs.cluster_host_load, events.CLUSTER_HOST_LOAD_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_duckdb(spark, request, which, run, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(run(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_approx_hosts_within_error(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {r.cluster_id: r for r in runs.approx_distinct_hosts_per_cluster(spark, data_dir).collect()}
    exact = duck(data_dir).execute(events.APPROX_DISTINCT_HOSTS_EXACT_SQL).fetchall()
    assert set(got) == {c for c, _, _ in exact}
    for cluster, hosts, lines in exact:
        assert got[cluster].exact_lines == lines
        assert abs(got[cluster].approx_hosts - hosts) <= max(1, 0.05 * hosts)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_task_quantiles_within_rank_error(spark, request, which):
    data_dir = request.getfixturevalue(which)
    tasks = runs.task_durations(spark, data_dir).select("application_id", "duration_ms").collect()
    by_app: dict[str, list[int]] = {}
    for r in tasks:
        by_app.setdefault(r.application_id, []).append(r.duration_ms)
    got = runs.approx_task_duration_quantiles(spark, data_dir).collect()
    assert {r.application_id for r in got} == set(by_app)
    for r in got:
        values = sorted(by_app[r.application_id])
        n = len(values)
        assert r.tasks == n
        for q, v in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_failures_per_cluster_adds_up(spark, sf_dir):
    outcomes = runs.application_outcomes(spark, sf_dir)
    per_cluster = {r.cluster_id: r for r in events.failures_per_cluster(outcomes).collect()}
    rows = outcomes.collect()
    assert sum(r.applications for r in per_cluster.values()) == len(rows)
    for cluster, r in per_cluster.items():
        mine = [o for o in rows if o.cluster_id == cluster]
        assert r.failed_applications == sum(1 for o in mine if o.failed)
