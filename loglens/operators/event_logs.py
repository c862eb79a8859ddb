"""Application event logs: one JSON object a line, read into typed tables.

A driver that dies leaves its last line cut off.  Spark's JSON reader would
return what it could read of such a line, so each line is read as the first of
two elements of an array: only a complete object lets the second follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions import logs
from loglens.functions.time import ntz_literal, seconds_between
from loglens.operators import oracle_sql as q
from loglens.operators.ranking import running_total

TASK_END = "SparkListenerTaskEnd"
EXECUTOR_ADDED = "SparkListenerExecutorAdded"
STAGE_EVENTS = ("SparkListenerStageSubmitted", "SparkListenerStageCompleted")

_TASK_FIELDS = """
`Event` string, `Stage ID` bigint, `Task End Reason` struct<`Reason` string>,
`Task Info` struct<`Task ID` bigint, `Executor ID` string, `Host` string, `Launch Time` bigint, `Finish Time` bigint>,
`Task Metrics` struct<`Executor Run Time` bigint, `JVM GC Time` bigint, `Disk Bytes Spilled` bigint,
  `Input Metrics` struct<`Bytes Read` bigint>,
  `Shuffle Read Metrics` struct<`Fetch Wait Time` bigint, `Remote Bytes Read` bigint, `Local Bytes Read` bigint>,
  `Shuffle Write Metrics` struct<`Shuffle Bytes Written` bigint>>
"""
_EXECUTOR_FIELDS = "`Event` string, `Executor ID` string, `Executor Info` struct<`Total Cores` bigint>"
_STAGE_FIELDS = """
`Event` string,
`Stage Info` struct<`Stage ID` bigint, `Stage Attempt ID` bigint, `Submission Time` bigint, `Completion Time` bigint>
"""

#: Where each column of a finished task attempt stands in its event.
TASK_COLUMNS = {
    "stage_id": "Stage ID",
    "task_id": "Task Info.Task ID",
    "executor_id": "Task Info.Executor ID",
    "host": "Task Info.Host",
    "end_reason": "Task End Reason.Reason",
    "launch_ms": "Task Info.Launch Time",
    "finish_ms": "Task Info.Finish Time",
    "run_ms": "Task Metrics.Executor Run Time",
    "gc_ms": "Task Metrics.JVM GC Time",
    "spilled_bytes": "Task Metrics.Disk Bytes Spilled",
    "input_bytes": "Task Metrics.Input Metrics.Bytes Read",
    "fetch_wait_ms": "Task Metrics.Shuffle Read Metrics.Fetch Wait Time",
    "remote_read_bytes": "Task Metrics.Shuffle Read Metrics.Remote Bytes Read",
    "local_read_bytes": "Task Metrics.Shuffle Read Metrics.Local Bytes Read",
    "written_bytes": "Task Metrics.Shuffle Write Metrics.Shuffle Bytes Written",
}


_ALL_READ = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_events(lines: DataFrame, fields: str) -> DataFrame:
    """``file_path, line_no, value, event``: each line as a struct of ``fields``.

    ``event`` is NULL unless the line is one complete JSON object.  Names are
    matched exactly; a field that is missing, null or of another type is NULL.
    """
    read = F.from_json(F.concat(F.lit("["), F.col("value"), F.lit(",{}]")), f"array<struct<{fields}>>", _ALL_READ)
    starts = F.ltrim(F.col("value"), F.lit(" \t\r\n")).startswith("{")
    return lines.select("file_path", F.col("line_no").cast("long").alias("line_no"), "value", read.alias("read")).select(
        "file_path", "line_no", "value", F.when(starts & (F.size("read") == 2), F.col("read")[0]).alias("event")
    )


def _task_columns() -> list[Column]:
    def field(path: str) -> Column:
        found = F.col("event")
        for name in path.split("."):
            found = found[name]
        return found

    return [field(path).alias(name) for name, path in TASK_COLUMNS.items()]


def tasks_and_unreadable(lines: DataFrame) -> DataFrame:
    """Finished task attempts, and the lines that are no complete object, told apart by ``part``.

    Repeated deliveries are dropped after parsing, so that only typed columns are shuffled.
    """
    part = F.when(F.col("event").isNull(), "unreadable").when(F.col("event.Event") == TASK_END, "tasks")
    return (
        read_events(lines, _TASK_FIELDS)
        .select(
            "file_path", "line_no", logs.application_id().alias("application_id"), *_task_columns(),
            F.when(F.col("event").isNull(), F.col("value")).alias("value"), part.alias("part"),
        )
        .where("part IS NOT NULL")
        .dropDuplicates(["file_path", "line_no"])
    )


def task_ends(lines: DataFrame) -> DataFrame:
    """One row for each finished task attempt, failed ones included."""
    return tasks_and_unreadable(lines).where("part = 'tasks'").drop("value", "part")


def stage_bottlenecks(tasks: DataFrame) -> DataFrame:
    """Per application and stage: elapsed and task time, its causes of delay, and its share of the application's task time."""
    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).alias(name)

    stages = tasks.groupBy("application_id", "stage_id").agg(
        F.count("*").alias("tasks"),
        (F.max("finish_ms") - F.min("launch_ms")).alias("elapsed_ms"),
        *[total(c) for c in ("run_ms", "gc_ms", "fetch_wait_ms", "spilled_bytes")],
    )
    whole = stages.groupBy("application_id").agg(F.sum("run_ms").alias("whole"))
    return stages.join(whole, "application_id").withColumn("run_share", F.try_divide("run_ms", "whole")).drop("whole")


def shuffle_bytes_by_application(tasks: DataFrame) -> DataFrame:
    """Per application: tasks, and the bytes they read from and wrote for shuffles."""
    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0))

    remote, local = total("remote_read_bytes"), total("local_read_bytes")
    return tasks.groupBy("application_id").agg(
        F.count("*").alias("tasks"),
        (remote + local).alias("read_bytes"),
        remote.alias("remote_read_bytes"),
        local.alias("local_read_bytes"),
        total("written_bytes").alias("written_bytes"),
    )


def added_executors(lines: DataFrame) -> DataFrame:
    """``application_id, executor_id, cores``: every executor an application was given."""
    found = read_events(lines, _EXECUTOR_FIELDS).where(F.col("event.Event") == EXECUTOR_ADDED)
    return (
        found.select(
            logs.application_id().alias("application_id"),
            F.col("event")["Executor ID"].alias("executor_id"),
            F.col("event")["Executor Info"]["Total Cores"].alias("cores"),
        )
        .groupBy("application_id", "executor_id").agg(F.max("cores").alias("cores"))
    )


def peak_tasks(tasks: DataFrame) -> DataFrame:
    """Per application: the most tasks running at one moment.

    Starts and ends are summed per millisecond first; the running total over them
    splits an application over several tasks.
    """
    ran = tasks.where("launch_ms < finish_ms")
    moments = (
        ran.select("application_id", F.explode(F.array(
            F.struct(F.col("launch_ms").alias("at"), F.lit(1).alias("change")),
            F.struct(F.col("finish_ms").alias("at"), F.lit(-1).alias("change")),
        )).alias("x"))
        .groupBy("application_id", F.col("x.at").alias("at")).agg(F.sum("x.change").alias("change"))
    )
    running = running_total(moments, "application_id", [F.col("at")], "change", "running")
    return running.groupBy("application_id").agg(F.max("running").alias("peak_tasks"))


def executor_sizing_advice(executors: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per application: executors it had, executors its busiest moment needed, and those it could give back."""
    had = executors.groupBy("application_id").agg(F.count_distinct("executor_id").alias("executors"), F.max("cores").alias("cores"))
    peak = F.coalesce("peak_tasks", F.lit(0).cast("long"))
    needed = F.ceil(F.try_divide(peak, F.col("cores"))).cast("long")
    return had.join(peak_tasks(tasks), "application_id", "left").select(
        "application_id", "executors", "cores", peak.alias("peak_tasks"), needed.alias("needed_executors"),
        (F.col("executors") - needed).alias("spare_executors"),
    )


def stage_runs(lines: DataFrame) -> DataFrame:
    """``application_id, stage_id, started_ms, ended_ms`` of every stage attempt that started; one that never ended has no end."""
    info = F.col("event")["Stage Info"]
    return (
        read_events(lines, _STAGE_FIELDS).where(F.col("event.Event").isin(*STAGE_EVENTS))
        .select(
            logs.application_id().alias("application_id"), info["Stage ID"].alias("stage_id"),
            info["Stage Attempt ID"].alias("attempt"), info["Submission Time"].alias("started"), info["Completion Time"].alias("ended"),
        )
        .groupBy("application_id", "stage_id", "attempt")
        .agg(F.min("started").alias("started_ms"), F.max("ended").alias("ended_ms"))
        .where("started_ms IS NOT NULL").drop("attempt")
    )


def errors_by_running_stage(parsed: DataFrame, stages: DataFrame, time_zone: str = "UTC", bucket_ms: int = 3_600_000) -> DataFrame:
    """Every ERROR line with a time, once for each stage of its application that was running in that second.

    ``parsed`` has the columns of the parsed line table, with log times of
    ``time_zone``; an error that hits no stage has ``stage_id`` NULL.  Stages and
    errors meet in buckets of time, so neither a long stage nor a busy application
    lies in one task; a stage takes part only in buckets where its application has errors.
    """
    instant = F.convert_timezone(F.lit(time_zone), F.lit("UTC"), F.col("log_time"))
    errors = parsed.where("log_level = 'ERROR' AND log_time IS NOT NULL").select(
        "file_path", "line_no", "application_id", "log_time", seconds_between(ntz_literal("1970-01-01 00:00:00"), instant).alias("second")
    ).withColumn("bucket", F.floor(F.col("second") * 1000 / bucket_ms))
    hit = errors.groupBy("application_id").agg(F.min("bucket").alias("first"), F.max("bucket").alias("last"))
    begins = F.greatest(F.floor(F.col("started_ms") / bucket_ms), "first")
    ends = F.least(F.floor(F.col("ended_ms") / bucket_ms), "last")  # the last error's, if the stage never ended
    spread = (
        stages.join(hit, "application_id").withColumns({"begins": begins, "ends": ends}).where("begins <= ends")
        .select("application_id", "stage_id", "started_ms", "ended_ms", F.explode(F.sequence("begins", "ends")).alias("bucket"))
    )
    runs = (F.col("started_ms") <= F.col("second") * 1000 + 999) & (F.coalesce("ended_ms", F.lit((1 << 63) - 1)) >= F.col("second") * 1000)
    same = (F.col("e.application_id") == F.col("s.application_id")) & (F.col("e.bucket") == F.col("s.bucket"))
    return (
        errors.alias("e").join(spread.alias("s"), same & runs, "left")
        .select("file_path", "line_no", "e.application_id", "log_time", "stage_id").distinct()
    )


_APPLICATION = "regexp_extract(file_path, 'application_[0-9]+_[0-9]+', 0)"
_EVENTS = f"""
SELECT DISTINCT ON (file_path, line_no) file_path, line_no, {_APPLICATION} AS application_id, CAST(value AS JSON) AS e
FROM application_event_lines WHERE json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'
"""

EVENT_LOG_INGEST_SQL = f"""
SELECT file_path, line_no, application_id, CAST(e->>'$."Stage ID"' AS BIGINT) AS stage_id,
       CAST(e->>'$."Task Info"."Task ID"' AS BIGINT) AS task_id, e->>'$."Task Info"."Executor ID"' AS executor_id,
       e->>'$."Task Info"."Host"' AS host, e->>'$."Task End Reason"."Reason"' AS end_reason,
       CAST(e->>'$."Task Info"."Launch Time"' AS BIGINT) AS launch_ms,
       CAST(e->>'$."Task Info"."Finish Time"' AS BIGINT) AS finish_ms,
       CAST(e->>'$."Task Metrics"."Executor Run Time"' AS BIGINT) AS run_ms,
       CAST(e->>'$."Task Metrics"."JVM GC Time"' AS BIGINT) AS gc_ms,
       CAST(e->>'$."Task Metrics"."Disk Bytes Spilled"' AS BIGINT) AS spilled_bytes,
       CAST(e->>'$."Task Metrics"."Input Metrics"."Bytes Read"' AS BIGINT) AS input_bytes,
       CAST(e->>'$."Task Metrics"."Shuffle Read Metrics"."Fetch Wait Time"' AS BIGINT) AS fetch_wait_ms,
       CAST(e->>'$."Task Metrics"."Shuffle Read Metrics"."Remote Bytes Read"' AS BIGINT) AS remote_read_bytes,
       CAST(e->>'$."Task Metrics"."Shuffle Read Metrics"."Local Bytes Read"' AS BIGINT) AS local_read_bytes,
       CAST(e->>'$."Task Metrics"."Shuffle Write Metrics"."Shuffle Bytes Written"' AS BIGINT) AS written_bytes
FROM ({_EVENTS}) WHERE e->>'Event' = '{TASK_END}'
"""

STAGE_BOTTLENECKS_SQL = f"""
WITH s AS (
  SELECT application_id, stage_id, count(*) AS tasks, max(finish_ms) - min(launch_ms) AS elapsed_ms,
         CAST(coalesce(sum(run_ms), 0) AS BIGINT) AS run_ms, CAST(coalesce(sum(gc_ms), 0) AS BIGINT) AS gc_ms,
         CAST(coalesce(sum(fetch_wait_ms), 0) AS BIGINT) AS fetch_wait_ms,
         CAST(coalesce(sum(spilled_bytes), 0) AS BIGINT) AS spilled_bytes
  FROM ({EVENT_LOG_INGEST_SQL}) GROUP BY 1, 2)
SELECT *, run_ms / nullif(sum(run_ms) OVER (PARTITION BY application_id), 0) AS run_share FROM s
"""

SHUFFLE_BYTES_SQL = f"""
SELECT application_id, count(*) AS tasks,
       CAST(sum(coalesce(remote_read_bytes, 0) + coalesce(local_read_bytes, 0)) AS BIGINT) AS read_bytes,
       CAST(sum(coalesce(remote_read_bytes, 0)) AS BIGINT) AS remote_read_bytes,
       CAST(sum(coalesce(local_read_bytes, 0)) AS BIGINT) AS local_read_bytes,
       CAST(sum(coalesce(written_bytes, 0)) AS BIGINT) AS written_bytes
FROM ({EVENT_LOG_INGEST_SQL}) GROUP BY 1
"""

EXECUTOR_SIZING_SQL = f"""
WITH t AS ({EVENT_LOG_INGEST_SQL}),
x AS (SELECT application_id, count(DISTINCT e->>'Executor ID') AS executors,
             max(CAST(e->>'$."Executor Info"."Total Cores"' AS BIGINT)) AS cores
      FROM ({_EVENTS}) WHERE e->>'Event' = '{EXECUTOR_ADDED}' GROUP BY 1),
m AS (SELECT application_id, moment, sum(change) AS change FROM (
        SELECT application_id, launch_ms AS moment, 1 AS change FROM t WHERE launch_ms < finish_ms
        UNION ALL SELECT application_id, finish_ms, -1 FROM t WHERE launch_ms < finish_ms) GROUP BY 1, 2),
r AS (SELECT application_id, sum(change) OVER (PARTITION BY application_id ORDER BY moment) AS running FROM m),
p AS (SELECT application_id, CAST(max(running) AS BIGINT) AS peak FROM r GROUP BY 1)
SELECT application_id, executors, cores, coalesce(peak, 0) AS peak_tasks,
       CAST(ceil(coalesce(peak, 0) / cores) AS BIGINT) AS needed_executors,
       executors - CAST(ceil(coalesce(peak, 0) / cores) AS BIGINT) AS spare_executors
FROM x LEFT JOIN p USING (application_id)
"""

ERRORS_BY_RUNNING_STAGE_SQL = f"""
WITH s AS (
  SELECT application_id, CAST(e->>'$."Stage Info"."Stage ID"' AS BIGINT) AS stage_id,
         min(CAST(e->>'$."Stage Info"."Submission Time"' AS BIGINT)) AS started,
         max(CAST(e->>'$."Stage Info"."Completion Time"' AS BIGINT)) AS ended
  FROM ({_EVENTS}) WHERE e->>'Event' IN {STAGE_EVENTS}
  GROUP BY 1, 2, e->>'$."Stage Info"."Stage Attempt ID"'),
x AS (SELECT DISTINCT file_path, line_no, {q.APPLICATION_ID} AS application_id, {q.LOG_TIME} AS log_time,
             epoch_ms({q.LOG_TIME}) AS ms
      FROM container_log_lines WHERE {q.LEVEL} = 'ERROR' AND {q.LOG_TIME} IS NOT NULL)
SELECT DISTINCT file_path, line_no, x.application_id, log_time, stage_id
FROM x LEFT JOIN s ON x.application_id = s.application_id AND started < ms + 1000 AND coalesce(ended, ms) >= ms
"""
