"""Named analyses over a data folder: each takes ``(spark, data_dir)``.

These are the entry points a scheduler or notebook calls.  Each reads the
tables it needs from ``data_dir`` (one Parquet table per name) and returns the
lazy result DataFrame; nothing is collected to the driver.  Analyses that
write tables or keep state put them in a fresh folder under the session's
shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions import logs

from loglens.operators import (
    activity,
    anomalies,
    daily,
    deliveries,
    demand,
    distributions,
    entries,
    event_logs,
    events,
    graph,
    input_reads,
    job_runs,
    levels,
    models,
    parsing,
    release,
    reports,
    triage,
    trips,
    usage,
)
from loglens.plans import event_ingest, fare_sketches, incremental, jobs, trip_quality
from loglens.session import ensure_checkpoint_dir, fresh_dir
from loglens.sinks.files import write_lines, write_single_csv, write_table
from loglens.sinks.versioned import VersionedTable
from loglens.sources.results import read_result_csv
from loglens.sources import tables


# ---------------------------------------------------------------- log levels

def level_counts_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return levels.level_counts_all(tables.log_lines(spark, data_dir))


def level_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return levels.level_totals(tables.log_lines(spark, data_dir))


def level_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    return levels.level_percentages(tables.log_lines(spark, data_dir))


def level_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return levels.level_token_counts(tables.log_lines(spark, data_dir))


def component_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return levels.component_counts(tables.log_lines(spark, data_dir))


def error_line_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return levels.search_lines(tables.log_lines(spark, data_dir), "ERROR").select(
        "file_path", "line_no", "value"
    )


def python_timing_lines_first20(spark: SparkSession, data_dir: str) -> DataFrame:
    return levels.first_lines_matching(tables.log_lines(spark, data_dir), "PythonRunner: Times:", 20)


def sample_log_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return levels.sample_entries(tables.log_lines(spark, data_dir), n=10, seed=42)


def sample_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    return levels.sample_fraction(tables.log_lines(spark, data_dir), fraction=0.001, seed=42).select(
        "file_path", "line_no", "value"
    )


# ------------------------------------------------------------- cluster usage

def application_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.application_timeline(tables.log_lines(spark, data_dir))


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.cluster_summary(application_timeline(spark, data_dir))


def usage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.usage_totals(application_timeline(spark, data_dir))


def application_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.application_duration(application_timeline(spark, data_dir))


def corpus_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.corpus_inventory(tables.log_listing(spark, data_dir), tables.log_lines(spark, data_dir))


def top_applications_by_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.top_applications_by_files(tables.log_listing(spark, data_dir))


def container_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.container_inventory(tables.log_lines(spark, data_dir))


def application_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.application_concurrency(application_timeline(spark, data_dir))


def cluster_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.cluster_daily_usage(application_timeline(spark, data_dir))


# ------------------------------------------------------------ driver events

def executor_resource_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.executor_resource_requests(tables.log_lines(spark, data_dir))


def task_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.task_durations(tables.log_lines(spark, data_dir))


def stage_task_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.stage_task_skew(task_durations(spark, data_dir))


def approx_task_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.approx_task_duration_quantiles(task_durations(spark, data_dir))


def input_split_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.input_split_volume(tables.log_lines(spark, data_dir))


def python_runner_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.python_runner_timings(tables.log_lines(spark, data_dir))


def memory_block_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.memory_block_usage(tables.log_lines(spark, data_dir))


def containers_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.containers_per_host(tables.log_lines(spark, data_dir))


def approx_distinct_hosts_per_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.approx_distinct_hosts_per_cluster(tables.log_lines(spark, data_dir))


def application_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = tables.log_lines(spark, data_dir)
    return events.application_outcomes(lines, usage.application_timeline(lines))


def lost_tasks_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.lost_tasks_by_host(tables.log_lines(spark, data_dir))


def failed_container_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.failed_container_exits(tables.log_lines(spark, data_dir))


# ------------------------------------------------------ activity and entries

def hourly_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.hourly_level_counts(tables.log_lines(spark, data_dir))


def error_rate_by_application(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.error_rate_by_application(tables.log_lines(spark, data_dir))


def error_spike_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.error_spike_hours(tables.log_lines(spark, data_dir))


def out_of_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.out_of_order_lines(tables.log_lines(spark, data_dir))


def application_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.application_idle_gaps(tables.log_lines(spark, data_dir))


def log_template_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.log_template_counts(tables.log_lines(spark, data_dir))


def approx_top_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.top_templates(tables.log_lines(spark, data_dir), k=20)


def multiline_entry_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    return entries.assemble_entries(tables.log_lines(spark, data_dir))


def exception_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    assembled = entries.assemble_entries(tables.log_lines(spark, data_dir), keep_lines=True)
    return entries.exception_class_counts(assembled)


def host_application_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.host_application_components(tables.log_lines(spark, data_dir))


# --------------------------------------------------------------------- trips

def daily_trip_metrics_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.daily_trip_metrics(tables.trips(spark, data_dir), exact_percentile=True)


def trip_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.row_counts(tables.trips(spark, data_dir), year=2021)


def period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.period_totals(daily_trip_metrics_exact(spark, data_dir))


def sql_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.sql_trip_count(spark, tables.trips(spark, data_dir), view="taxi_trips")


def trip_schema_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.schema_preview(tables.trips(spark, data_dir))


def approx_daily_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.approx_daily_fare_quantiles(tables.trips(spark, data_dir))


def zone_daily_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.zone_daily_pickups(tables.trips(spark, data_dir), tables.zones(spark, data_dir))


def top_pickup_zones_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.top_pickup_zones_per_month(tables.trips(spark, data_dir), tables.zones(spark, data_dir))


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.hourly_demand_profile(tables.trips(spark, data_dir))


def payment_mix_tip_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.payment_mix_tip_rate(tables.trips(spark, data_dir))


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.borough_flow_matrix(tables.trips(spark, data_dir), tables.zones(spark, data_dir))


def monthly_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.monthly_revenue_rollup(tables.trips(spark, data_dir))


def late_trip_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.late_trip_arrivals(tables.trips(spark, data_dir))


def trip_speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.trip_speed_outliers(tables.trips(spark, data_dir))


# ------------------------------------------------------ distributions, reports

def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.duration_histogram(application_duration(spark, data_dir))


def _kept_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The timeline, one row per application, stored so that later steps do not read the log again."""
    ensure_checkpoint_dir(spark)
    return application_timeline(spark, data_dir).checkpoint()


def duration_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.duration_kde(usage.application_duration(_kept_timeline(spark, data_dir)))


def busiest_cluster_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    timeline = _kept_timeline(spark, data_dir)
    return distributions.busiest_cluster_durations(
        usage.application_duration(timeline), usage.cluster_summary(timeline)
    )


def level_report(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    # A handful of rows feeds both halves of the report, so the log is read once.
    counts = levels.level_counts(tables.log_lines(spark, data_dir), keep_unlevelled=True).checkpoint()
    return reports.level_report(levels.totals_from_counts(counts), levels.percentages_from_counts(counts))


def usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    timeline = _kept_timeline(spark, data_dir)
    return reports.usage_report(usage.usage_totals(timeline), usage.cluster_summary(timeline))


def daily_top5_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_top5_report(daily_trip_metrics_exact(spark, data_dir))


# -------------------------------------------------------------- trip quality

def trip_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_quality.dedup_trips(spark, tables.trips(spark, data_dir), fresh_dir(spark, "trip_dedup"))


def trip_validation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_dir(spark, "trip_validation")
    return trip_quality.quarantine_trips(spark, tables.trips(spark, data_dir), out)


# ------------------------------------------------------ incremental ingestion

def log_ingest_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest in two runs (files modified before 2023-09-01, then all), then once more.

    The last run finds nothing new; the table equals a single full ingest.
    """
    lines = tables.log_lines(spark, data_dir)
    early = incremental.files_modified_before(tables.log_listing(spark, data_dir), "2023-09-01 00:00:00")
    store = incremental.LineStore(spark, fresh_dir(spark, "log_ingest"))
    store.ingest(lines.join(early, "file_path", "left_semi"))
    store.ingest(lines)
    store.ingest(lines)
    return store.table()


def timeline_merge_upsert(spark: SparkSession, data_dir: str, cutoff_utc: str = "2023-09-01 00:00:00") -> DataFrame:
    """Timeline of files modified before ``cutoff_utc``, then merged with the rest."""
    lines = tables.log_lines(spark, data_dir)
    early = incremental.files_modified_before(tables.log_listing(spark, data_dir), cutoff_utc)
    first = lines.join(early, "file_path", "left_semi")
    second = lines.join(early, "file_path", "left_anti")
    table = VersionedTable(spark, fresh_dir(spark, "timeline"))
    incremental.upsert_timeline(table, usage.application_timeline(first))
    return incremental.upsert_timeline(table, usage.application_timeline(second))


# -------------------------------------------------------------------- models

def tip_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return models.tip_amount_model(tables.trips(spark, data_dir))


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return models.trip_duration_model(tables.trips(spark, data_dir))


def application_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = tables.log_lines(spark, data_dir)
    return models.application_profiles(
        usage.application_timeline(lines),
        usage.container_inventory(lines),
        events.task_durations(lines),
        activity.error_rate_by_application(lines),
    )


def parse_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.parse_log_lines(tables.log_lines(spark, data_dir))


def stage_completion_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.stage_completion_times(tables.log_lines(spark, data_dir))


def shuffle_fetch_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.shuffle_fetch_volume(tables.log_lines(spark, data_dir))


def broadcast_read_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.broadcast_read_times(tables.log_lines(spark, data_dir))


def task_exceptions_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.task_exceptions_by_stage(tables.log_lines(spark, data_dir))


def slow_python_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.slow_python_workers(tables.log_lines(spark, data_dir))


# ------------------------------------------------------------ building blocks
# Each building block of the analyses above, over the whole tables.

def extract_level(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = tables.log_lines(spark, data_dir)
    return lines.select("file_path", "line_no", logs.log_level("value").alias("log_level"))


def extract_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = tables.log_lines(spark, data_dir)
    return lines.select("file_path", "line_no", logs.timestamp_text("value").alias("ts_text"))


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.parse_log_lines(tables.log_lines(spark, data_dir)).select(
        "file_path", "line_no", "ts_text", "log_time"
    )


def extract_component(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = tables.log_lines(spark, data_dir)
    return lines.select("file_path", "line_no", logs.component("value").alias("component"))


def extract_application_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifiers per distinct log path (parsed once per file)."""
    files = tables.log_lines(spark, data_dir).select("file_path").distinct()
    return files.select("file_path", *[c.alias(n) for n, c in logs.application_columns("file_path").items()])


def extract_container_id(spark: SparkSession, data_dir: str) -> DataFrame:
    files = tables.log_lines(spark, data_dir).select("file_path").distinct()
    return files.select("file_path", logs.container_id("file_path").alias("container_id"))


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = tables.log_lines(spark, data_dir)
    return lines.select(F.col("value").alias("log_entry"), logs.log_level("value").alias("log_level"))


def filter_has_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.filter_has_level(parse_log_lines(spark, data_dir))


def filter_has_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.filter_has_timestamp(parse_log_lines(spark, data_dir))


def search_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines matching a regular expression (here: ERROR or Exception), with their position."""
    return levels.search_lines(tables.log_lines(spark, data_dir), r"ERROR|Exception", regex=True).select(
        "file_path", "line_no", "value"
    )


def level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return levels.level_counts(tables.log_lines(spark, data_dir))


def filter_positive_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return application_duration(spark, data_dir).where(F.col("duration_sec") > 0)


def scan_parquet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.trips(spark, data_dir)


def filter_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.trips_in_year(tables.trips(spark, data_dir), 2021)


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    trips_df = daily.trips_in_year(tables.trips(spark, data_dir), 2021)
    return daily.with_date_parts(trips_df).select("tpep_pickup_datetime", *daily.DAY_KEYS)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.row_counts(tables.trips(spark, data_dir), year=2021)


def daily_basic_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.daily_trip_metrics(tables.trips(spark, data_dir)).select(
        *daily.DAY_KEYS, "num_trips", "mean_trip_distance", "max_mta_tax", "min_tip_amount"
    )


def daily_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.daily_trip_metrics(tables.trips(spark, data_dir)).select(*daily.DAY_KEYS, "q95_fare_amount")


def daily_ceil_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.daily_trip_metrics(tables.trips(spark, data_dir)).select(*daily.DAY_KEYS, "mean_passenger_count")


def sort_descending(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.latest_first(daily_trip_metrics_exact(spark, data_dir))


def top_k_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.top_k_days(daily_trip_metrics_exact(spark, data_dir), 20)


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    trips_df = tables.trips(spark, data_dir)
    return daily.first_rows(trips_df, 5, order=trips_df.columns)


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily table as one CSV file and read it back with its schema."""
    path = write_single_csv(daily_trip_metrics_exact(spark, data_dir), f"{fresh_dir(spark, 'sink_csv')}/daily.csv")
    schema = (
        "dt_year int, dt_month int, dt_day int, num_trips bigint, mean_trip_distance double, max_mta_tax double, "
        "q95_fare_amount double, min_tip_amount double, mean_passenger_count bigint"
    )
    return read_result_csv(spark, path, schema)


def sink_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the level report as a text file and read its lines back."""
    path = write_lines(level_report(spark, data_dir), f"{fresh_dir(spark, 'sink_text')}/summary.txt")
    return spark.read.text(path).withColumnRenamed("value", "line")


def executor_allocation_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.executor_allocation_progress(tables.log_lines(spark, data_dir))


def cluster_host_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.cluster_host_load(tables.log_lines(spark, data_dir))


# ----------------------------------------------------------------- event logs

def event_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the task table and the quarantine of unreadable lines; return the task table."""
    return event_ingest.ingest_event_logs(spark, tables.event_lines(spark, data_dir), fresh_dir(spark, "event_log_ingest")).tasks()


def stage_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_logs.stage_bottlenecks(event_logs.task_ends(tables.event_lines(spark, data_dir)))


def shuffle_bytes_by_application(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_logs.shuffle_bytes_by_application(event_logs.task_ends(tables.event_lines(spark, data_dir)))


def executor_sizing_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = tables.event_lines(spark, data_dir)
    return event_logs.executor_sizing_advice(event_logs.added_executors(lines), event_logs.task_ends(lines))


def errors_by_running_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = incremental.parse_lines(tables.log_lines(spark, data_dir))
    return event_logs.errors_by_running_stage(parsed, event_logs.stage_runs(tables.event_lines(spark, data_dir)))


def straggler_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    return job_runs.straggler_causes(event_log_ingest(spark, data_dir))


def recurring_job_slowdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = tables.event_lines(spark, data_dir)
    return job_runs.recurring_job_slowdowns(lines, event_logs.task_ends(lines))


def core_hours_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = tables.event_lines(spark, data_dir)
    return job_runs.core_hours_by_user(lines, event_logs.task_ends(lines))


# ------------------------------------------------------ errors and repeated reads

def application_error_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    return triage.application_error_triage(tables.log_lines(spark, data_dir), application_outcomes(spark, data_dir))


def input_reread_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return input_reads.input_reread_volume(tables.log_lines(spark, data_dir))


# -------------------------------------------------------- sharing and anomalies

def anonymized_log_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all log lines with their host names masked as a table and return it."""
    masked = release.mask_hosts(tables.log_lines(spark, data_dir))
    return spark.read.parquet(write_table(masked, f"{fresh_dir(spark, 'anonymized_log_release')}/lines"))


def container_log_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.container_anomalies(tables.log_lines(spark, data_dir))


def borough_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.borough_demand_forecast(tables.trips(spark, data_dir), tables.zones(spark, data_dir))


# ------------------------------------------------------------- saved summaries

def stored_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save fare summaries per day and delivering month, then ask them for every month, quarter and the year."""
    saved = fare_sketches.save_fare_sketches(tables.trips(spark, data_dir), f"{fresh_dir(spark, 'fare_sketches')}/days")
    return fare_sketches.fare_quantiles(spark, saved, fare_sketches.calendar_ranges(2021))


# ------------------------------------------------------- deliveries and caching

def log_delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.delivery_reconciliation(tables.log_lines(spark, data_dir), tables.log_listing(spark, data_dir))


def cache_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.cache_efficiency(tables.log_lines(spark, data_dir))
