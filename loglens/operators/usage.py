"""Cluster usage: application timelines, cluster summaries and inventories.

The timeline is built in two aggregation levels.  Lines are first reduced to
one row per file (earliest and latest time); because the rows of a file are
stored together, the map-side partial aggregate shrinks each task's output to
a few rows per file before any shuffle.  Only then is the application parsed
out of the path (once per file, not once per line) and the files merged per
application.  A hot application with a tenth of all lines therefore never
lands whole on one task: it arrives as one small row per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions import logs, patterns
from loglens.functions.time import micros_between, seconds_between
from loglens.operators import oracle_sql as q
from loglens.operators.ranking import running_total

TIMELINE_COLUMNS = ["cluster_id", "application_id", "app_number", "start_time", "end_time"]


def file_time_ranges(lines: DataFrame, strict: bool = False) -> DataFrame:
    """``file_path, start_time, end_time`` of the timed lines of each file.

    ``min`` and ``max`` skip untimed lines (NULL times) by themselves; files
    without any timed line are dropped after the aggregate, so the time is
    parsed once per line and never again in a filter.
    """
    return (
        lines.select("file_path", logs.log_time("value", strict=strict).alias("log_time"))
        .groupBy("file_path")
        .agg(F.min("log_time").alias("start_time"), F.max("log_time").alias("end_time"))
        .where(F.col("start_time").isNotNull())
    )


def merge_timelines(ranges: DataFrame) -> DataFrame:
    """Merge per-file (or per-batch) time ranges into one row per application."""
    if "application_id" not in ranges.columns:
        ranges = ranges.withColumns(logs.application_columns("file_path"))
    return ranges.groupBy("application_id", "cluster_id", "app_number").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time")
    ).select(*TIMELINE_COLUMNS)


def application_timeline(lines: DataFrame, strict: bool = False) -> DataFrame:
    """One row per application with a timed line: first and last wall-clock time.

    Lines whose path has no application id form one application ''.
    """
    return merge_timelines(file_time_ranges(lines, strict=strict))


def cluster_summary(timeline: DataFrame) -> DataFrame:
    """``rank, cluster_id, num_applications, cluster_first_app, cluster_last_app``.

    Busiest first, ties by cluster id.  The ranking window sees one row per
    cluster, so its single partition stays small.
    """
    summary = timeline.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("num_applications"),
        F.min("start_time").alias("cluster_first_app"),
        F.max("end_time").alias("cluster_last_app"),
    )
    rank = F.row_number().over(
        Window.orderBy(F.col("num_applications").desc(), F.col("cluster_id").asc())
    )
    return summary.select(
        rank.cast("int").alias("rank"),
        "cluster_id",
        "num_applications",
        "cluster_first_app",
        "cluster_last_app",
    )


def usage_totals(timeline: DataFrame) -> DataFrame:
    """One row: ``total_clusters, total_applications, avg_apps_per_cluster``."""
    per_cluster = timeline.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n"))
    clusters = F.count(F.lit(1))
    apps = F.coalesce(F.sum("n"), F.lit(0))
    return per_cluster.agg(
        clusters.alias("total_clusters"),
        apps.cast("bigint").alias("total_applications"),
        F.coalesce(F.try_divide(apps.cast("double"), clusters.cast("double")), F.lit(0.0)).alias(
            "avg_apps_per_cluster"
        ),
    )


def application_duration(timeline: DataFrame) -> DataFrame:
    """``cluster_id, application_id, start_time, end_time, duration_sec``.

    Durations are differences of wall-clock values, so daylight-saving changes
    cannot distort them.
    """
    return timeline.select(
        "cluster_id",
        "application_id",
        "start_time",
        "end_time",
        seconds_between("start_time", "end_time").cast("double").alias("duration_sec"),
    )


def corpus_inventory(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """One row counting application folders, log files (empty ones too), bytes and lines."""
    log_files = listing.where(F.col("file_path").endswith(".log"))
    app = logs.application_id("file_path")
    files = log_files.agg(
        F.count_distinct(F.when(app != "", app)).alias("applications"),
        F.count(F.lit(1)).alias("log_files"),
        F.count_if(F.col("size_bytes") == 0).cast("bigint").alias("empty_log_files"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
    )
    # Count per file first: rows of a file are stored together, so the partial
    # aggregate is tiny, and both line totals come from it.
    per_file = lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("n"))
    line_stats = per_file.agg(
        F.count(F.lit(1)).alias("files_with_lines"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_lines"),
    )
    # Both sides are global aggregates: exactly one row each.
    return _one_row_join(files, line_stats).select(
        "applications", "log_files", "empty_log_files", "files_with_lines", "total_bytes", "total_lines"
    )


def _one_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join two single-row aggregates on a constant key (a broadcast equi-join)."""
    k = "_one"
    return left.withColumn(k, F.lit(1)).join(F.broadcast(right.withColumn(k, F.lit(1))), k).drop(k)


def top_applications_by_files(listing: DataFrame, k: int = 5) -> DataFrame:
    """``rank, application_id, files``: applications with the most ``.log`` files."""
    app = logs.application_id("file_path")
    top = (
        listing.where(F.col("file_path").endswith(".log"))
        .select(app.alias("application_id"), "file_path")
        .where(F.col("application_id") != "")
        .groupBy("application_id")
        .agg(F.count_distinct("file_path").alias("files"))
        .orderBy(F.col("files").desc(), F.col("application_id").asc())
        .limit(k)
    )
    rank = F.row_number().over(Window.orderBy(F.col("files").desc(), F.col("application_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "application_id", "files")


def container_inventory(lines: DataFrame) -> DataFrame:
    """Per container log file: application, role, attempt, line counts, time range.

    Lines are aggregated per file first; the path is parsed once per file.
    """
    per_file = (
        lines.select("file_path", logs.log_time("value").alias("t"))
        .groupBy("file_path")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count("t").alias("timed_lines"),
            F.min("t").alias("first_time"),
            F.max("t").alias("last_time"),
        )
    )
    number = logs.container_part("file_path", 4)
    return (
        per_file.where(F.col("file_path").rlike(patterns.CONTAINER))
        .select(
            "file_path",
            logs.container_id("file_path").alias("container_id"),
            logs.application_id("file_path").alias("application_id"),
            logs.container_part("file_path", 3).alias("attempt"),
            number.alias("container_number"),
            F.when(number == patterns.MASTER_CONTAINER, "master").otherwise("executor").alias("role"),
            "lines",
            "timed_lines",
            "first_time",
            "last_time",
        )
    )


def application_concurrency(timeline: DataFrame) -> DataFrame:
    """Per cluster: applications, most running at one instant, and when first.

    A sweep over start (+1) and end (-1) events ordered by time, starts before
    ends at the same instant so that touching closed intervals overlap.  The
    running count is a distributed grouped running total, so a cluster that
    holds most applications is still split across tasks.
    """
    starts = timeline.select(
        "cluster_id", "application_id", F.col("start_time").alias("t"), F.lit(0).alias("kind"), F.lit(1).alias("delta")
    )
    ends = timeline.select(
        "cluster_id", "application_id", F.col("end_time").alias("t"), F.lit(1).alias("kind"), F.lit(-1).alias("delta")
    )
    order = [F.col("t"), F.col("kind"), F.col("application_id")]
    running = running_total(starts.unionByName(ends), "cluster_id", order, "delta", "running")
    per_start = running.where(F.col("kind") == 0)
    best = per_start.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("applications"),
        F.max("running").alias("max_concurrent"),
    )
    # One row per cluster on the right side.
    first_peak = (
        per_start.join(best, "cluster_id")
        .where(F.col("running") == F.col("max_concurrent"))
        .groupBy("cluster_id", "applications", "max_concurrent")
        .agg(F.min("t").alias("peak_time"))
    )
    return first_peak.select(
        "cluster_id",
        F.col("applications").cast("bigint").alias("applications"),
        F.col("max_concurrent").cast("bigint").alias("max_concurrent"),
        "peak_time",
    )


def cluster_daily_usage(timeline: DataFrame) -> DataFrame:
    """Per cluster and day: active and started applications, application-hours.

    Each application is expanded to the calendar days it touches (bounded by
    its own length), and its hours on a day are the overlap with that day.
    """
    start_day = F.to_date("start_time")
    days = timeline.select(
        "cluster_id",
        "start_time",
        "end_time",
        F.explode(F.sequence(start_day, F.to_date("end_time"), F.expr("INTERVAL 1 DAY"))).alias("day"),
    )
    day_start = F.col("day").cast("timestamp_ntz")
    day_end = F.date_add("day", 1).cast("timestamp_ntz")
    lo = F.greatest(F.col("start_time"), day_start)
    hi = F.least(F.col("end_time"), day_end)
    hours = micros_between(lo, hi).cast("double") / F.lit(3_600_000_000.0)
    return days.groupBy("cluster_id", "day").agg(
        F.count(F.lit(1)).alias("active_apps"),
        F.count_if(F.to_date("start_time") == F.col("day")).cast("bigint").alias("started_apps"),
        F.sum(F.greatest(hours, F.lit(0.0))).alias("app_hours"),
    )


APPLICATION_TIMELINE_SQL = q.TIMELINE

CLUSTER_SUMMARY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY num_applications DESC, cluster_id) AS INTEGER) AS rank,
       cluster_id, num_applications, cluster_first_app, cluster_last_app
FROM (SELECT cluster_id, count(*) AS num_applications, min(start_time) AS cluster_first_app,
             max(end_time) AS cluster_last_app
      FROM ({q.TIMELINE}) GROUP BY cluster_id)
"""

USAGE_TOTALS_SQL = f"""
SELECT count(DISTINCT cluster_id) AS total_clusters, count(*) AS total_applications,
       coalesce(count(*) / nullif(count(DISTINCT cluster_id), 0), 0.0) AS avg_apps_per_cluster
FROM ({q.TIMELINE})
"""

APPLICATION_DURATION_SQL = f"""
SELECT cluster_id, application_id, start_time, end_time,
       CAST(date_diff('second', start_time, end_time) AS DOUBLE) AS duration_sec
FROM ({q.TIMELINE})
"""

CORPUS_INVENTORY_SQL = f"""
SELECT (SELECT count(DISTINCT nullif({q.APPLICATION_ID}, '')) FROM log_file_listing WHERE suffix(file_path, '.log')) AS applications,
       (SELECT count(*) FROM log_file_listing WHERE suffix(file_path, '.log')) AS log_files,
       (SELECT count(*) FROM log_file_listing WHERE suffix(file_path, '.log') AND size_bytes = 0) AS empty_log_files,
       (SELECT count(DISTINCT file_path) FROM container_log_lines) AS files_with_lines,
       (SELECT CAST(coalesce(sum(size_bytes), 0) AS BIGINT) FROM log_file_listing WHERE suffix(file_path, '.log')) AS total_bytes,
       (SELECT count(*) FROM container_log_lines) AS total_lines
"""

TOP_APPLICATIONS_BY_FILES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY files DESC, application_id) AS INTEGER) AS rank, application_id, files
FROM (SELECT {q.APPLICATION_ID} AS application_id, count(DISTINCT file_path) AS files
      FROM log_file_listing WHERE suffix(file_path, '.log') AND {q.APPLICATION_ID} <> '' GROUP BY 1)
ORDER BY files DESC, application_id LIMIT 5
"""

CONTAINER_INVENTORY_SQL = f"""
SELECT file_path,
       regexp_extract(file_path, 'container_([0-9]+)_([0-9]+)_([0-9]+)_([0-9]+)', 0) AS container_id,
       {q.APPLICATION_ID} AS application_id,
       regexp_extract(file_path, 'container_([0-9]+)_([0-9]+)_([0-9]+)_([0-9]+)', 3) AS attempt,
       regexp_extract(file_path, 'container_([0-9]+)_([0-9]+)_([0-9]+)_([0-9]+)', 4) AS container_number,
       CASE WHEN regexp_extract(file_path, 'container_([0-9]+)_([0-9]+)_([0-9]+)_([0-9]+)', 4) = '000001'
            THEN 'master' ELSE 'executor' END AS role,
       count(*) AS lines, count({q.LOG_TIME}) AS timed_lines,
       min({q.LOG_TIME}) AS first_time, max({q.LOG_TIME}) AS last_time
FROM container_log_lines
WHERE regexp_matches(file_path, 'container_[0-9]+_[0-9]+_[0-9]+_[0-9]+')
GROUP BY file_path
"""

APPLICATION_CONCURRENCY_SQL = f"""
WITH t AS ({q.TIMELINE}),
pts AS (SELECT a.cluster_id, a.start_time AS p,
               (SELECT count(*) FROM t b WHERE b.cluster_id = a.cluster_id
                  AND b.start_time <= a.start_time AND b.end_time >= a.start_time) AS c
        FROM t a)
SELECT cluster_id, count(*) AS applications, max(c) AS max_concurrent,
       min(p) FILTER (WHERE c = mc) AS peak_time
FROM (SELECT *, max(c) OVER (PARTITION BY cluster_id) AS mc FROM pts)
GROUP BY cluster_id
"""

CLUSTER_DAILY_USAGE_SQL = f"""
WITH t AS ({q.TIMELINE}),
d AS (SELECT cluster_id, start_time, end_time,
             unnest(generate_series(CAST(start_time AS DATE), CAST(end_time AS DATE), INTERVAL 1 DAY))::DATE AS day
      FROM t)
SELECT cluster_id, day, count(*) AS active_apps,
       count(*) FILTER (WHERE CAST(start_time AS DATE) = day) AS started_apps,
       sum(greatest(date_diff('microsecond', greatest(start_time, day::TIMESTAMP),
                              least(end_time, (day + 1)::TIMESTAMP)), 0) / 3600000000.0) AS app_hours
FROM d GROUP BY cluster_id, day
"""

POSITIVE_DURATIONS_SQL = f"SELECT * FROM ({APPLICATION_DURATION_SQL}) WHERE duration_sec > 0"
