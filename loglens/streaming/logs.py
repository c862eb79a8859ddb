"""Streaming analyses over log lines as they land: running level counts,
ten-minute ERROR windows per cluster, and an upserted application timeline.

All three are restartable: progress and aggregation state live in the
checkpoint folder, and results are published as versioned tables keyed by
micro-batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions import logs
from loglens.operators import levels, usage
from loglens.operators import oracle_sql as q
from loglens.plans.incremental import merge_timeline_rows
from loglens.sinks.versioned import VersionedTable
from loglens.streaming.common import (
    publish_each_batch,
    read_landing,
    run_available,
    upsert_replace,
    window_columns,
)

LINE_SCHEMA = "file_path string, line_no int, value string"
LEVEL_COUNTS_SCHEMA = "log_level string, count bigint"
ERROR_WINDOWS_SCHEMA = "cluster_id string, window_start timestamp_ntz, window_end timestamp_ntz, error_lines bigint"
TIMELINE_SCHEMA = (
    "cluster_id string, application_id string, app_number string, "
    "start_time timestamp_ntz, end_time timestamp_ntz"
)


def level_counts_stream(lines: DataFrame) -> DataFrame:
    """Running lines per level (stateful; one state row per level)."""
    return (
        lines.select(logs.log_level("value").alias("log_level"))
        .where(F.col("log_level") != "")
        .groupBy("log_level")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def streaming_level_counts(
    spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Run the level counts over everything landed; returns the published counts."""
    table = VersionedTable(spark, f"{work_dir}/level_counts", LEVEL_COUNTS_SCHEMA)
    stream = level_counts_stream(read_landing(spark, source, LINE_SCHEMA, max_files_per_trigger))
    writer = stream.writeStream.outputMode("complete").foreachBatch(
        publish_each_batch(lambda df, v: table.write(df, version=v))
    )
    run_available(writer, f"{work_dir}/level_counts_checkpoint", state_partitions)
    return table.latest()


def error_windows_stream(lines: DataFrame, minutes: int = 10) -> DataFrame:
    """ERROR lines per cluster in tumbling event-time windows (running counts)."""
    timed = lines.select(
        "file_path",
        logs.log_time("value").alias("log_time"),
        logs.log_level("value").alias("log_level"),
    ).where(F.col("log_time").isNotNull() & (F.col("log_level") == "ERROR"))
    return (
        timed.select(logs.cluster_id().alias("cluster_id"), "log_time")
        .groupBy("cluster_id", F.window("log_time", f"{minutes} minutes"))
        .agg(F.count(F.lit(1)).alias("error_lines"))
        .select("cluster_id", *window_columns(), "error_lines")
    )


def streaming_error_windows(
    spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Windows changed by each micro-batch replace their published counts.

    No watermark: a line arriving late still updates its window.
    """
    table = VersionedTable(spark, f"{work_dir}/error_windows", ERROR_WINDOWS_SCHEMA)
    stream = error_windows_stream(read_landing(spark, source, LINE_SCHEMA, max_files_per_trigger))
    writer = stream.writeStream.outputMode("update").foreachBatch(
        publish_each_batch(lambda df, v: upsert_replace(table, df, ["cluster_id", "window_start"], v))
    )
    run_available(writer, f"{work_dir}/error_windows_checkpoint", state_partitions)
    return table.latest()


def streaming_application_timeline(
    spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Each micro-batch's timeline is merged into the table (earliest start, latest end).

    The merge is its own state: min/max merging is order-free and idempotent,
    so no aggregation state has to be kept in the checkpoint.
    """
    table = VersionedTable(spark, f"{work_dir}/timeline", TIMELINE_SCHEMA)

    def publish(batch: DataFrame, version: int) -> None:
        incoming = usage.application_timeline(batch)
        current = table.latest()
        merged = merge_timeline_rows(current, incoming) if table.versions() else incoming
        table.write(merged.select(*usage.TIMELINE_COLUMNS), version=version)

    stream = read_landing(spark, source, LINE_SCHEMA, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(publish_each_batch(publish))
    run_available(writer, f"{work_dir}/timeline_checkpoint", state_partitions)
    return table.latest()


ERROR_WINDOWS_SQL = f"""
SELECT cluster_id, time_bucket(INTERVAL 10 MINUTE, t) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, t) + INTERVAL 10 MINUTE AS window_end, count(*) AS error_lines
FROM (SELECT {q.CLUSTER_ID} AS cluster_id, {q.LOG_TIME} AS t FROM container_log_lines WHERE {q.LEVEL} = 'ERROR')
WHERE t IS NOT NULL GROUP BY 1, 2, 3
"""

LEVEL_COUNTS_SQL = levels.LEVEL_COUNTS_SQL
TIMELINE_SQL = usage.APPLICATION_TIMELINE_SQL
