"""Physical plans: built-in expressions only, pushed filters, pruned columns, top-k."""

from __future__ import annotations

import pytest

from loglens import runs

LAZY = [
    "parse_log_lines", "level_counts_all", "level_totals", "level_percentages", "level_token_counts",
    "component_counts", "error_line_search", "python_timing_lines_first20", "sample_log_entries",
    "sample_fraction", "application_timeline", "cluster_summary", "usage_totals", "application_duration",
    "corpus_inventory", "top_applications_by_files", "container_inventory", "cluster_daily_usage",
    "executor_resource_requests", "task_durations", "stage_task_skew", "approx_task_duration_quantiles",
    "input_split_volume", "python_runner_timings", "memory_block_usage", "containers_per_host",
    "approx_distinct_hosts_per_cluster", "application_outcomes", "lost_tasks_by_host", "failed_container_exits",
    "hourly_level_counts", "error_spike_hours", "out_of_order_lines", "application_idle_gaps",
    "log_template_counts", "approx_top_templates", "multiline_entry_assembly", "exception_class_counts",
    "daily_trip_metrics_exact", "trip_row_counts", "period_totals", "approx_daily_fare_quantiles",
    "hourly_demand_profile", "payment_mix_tip_rate", "monthly_revenue_rollup", "late_trip_arrivals",
    "trip_speed_outliers", "duration_histogram", "duration_kde", "level_report", "usage_report",
    "daily_top5_report", "stage_completion_times", "shuffle_fetch_volume", "broadcast_read_times",
    "task_exceptions_by_stage", "slow_python_workers", "executor_allocation_progress", "extract_level",
    "extract_timestamp", "parse_timestamp", "extract_component", "extract_application_ids", "extract_container_id",
    "project_columns", "filter_has_level", "filter_has_timestamp", "search_logs", "level_counts",
    "filter_positive_duration", "filter_year", "date_parts", "row_counts", "daily_basic_metrics",
    "daily_percentile", "daily_ceil_mean", "sort_descending", "top_k_days", "table_preview",
    "zone_daily_pickups", "top_pickup_zones_per_month", "borough_flow_matrix", "error_rate_by_application",
    "application_concurrency", "cluster_host_load",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_no_python_in_plan(spark, sf_dir, name):
    plan = _plan(getattr(runs, name)(spark, sf_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan, name


def test_year_bounds_pushed_and_columns_pruned(spark, sf_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "4000")
    try:
        df = runs.daily_trip_metrics_exact(spark, sf_dir)
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2021-01-01T00:00)" in plan
    assert "LessThan(tpep_pickup_datetime,2022-01-01T00:00)" in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line][0]
    schema = scan[scan.index("ReadSchema: struct<") + len("ReadSchema: struct<"):].split(">")[0]
    cols = {c.split(":")[0] for c in schema.split(",")}
    assert cols == {"tpep_pickup_datetime", "trip_distance", "mta_tax", "fare_amount", "tip_amount", "passenger_count"}


def test_top_k_not_global_sort(spark, sf_dir):
    for name in ("component_counts", "python_timing_lines_first20", "sample_log_entries", "approx_top_templates"):
        plan = _plan(getattr(runs, name)(spark, sf_dir))
        assert "TakeOrderedAndProject" in plan, name


def test_timeline_aggregates_per_file_before_parsing_paths(spark, sf_dir):
    df = runs.application_timeline(spark, sf_dir)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    # The innermost aggregate groups by file only; the path regex sits above it.
    inner = plan[plan.rindex("Aggregate"):]
    assert inner.startswith("Aggregate [file_path")
    assert "application_" not in inner.split("\n")[0]


def test_event_marker_filter_runs_before_dedup(spark, sf_dir):
    plan = runs.executor_resource_requests(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
    dedup = plan.index("Aggregate [file_path")
    marker = plan.index("Contains(value#")
    assert plan[marker:].split(")")[0].endswith("Will request")
    assert marker > dedup  # printed below the aggregate, i.e. evaluated before it
