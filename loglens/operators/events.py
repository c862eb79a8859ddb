"""Driver and executor events read out of log lines: resources, tasks, splits,
python timings, memory blocks, container launches, exits and failures.

Each analysis first keeps only the lines that contain its fixed marker text
(a cheap literal test that runs before anything else), then drops repeated
deliveries of the same ``(file_path, line_no)``.  De-duplication therefore
shuffles only the few matching lines, never the whole log.  Fields are pulled
out with one regular expression per event type and the aggregates are plain
``groupBy`` with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions import logs
from loglens.functions.time import seconds_between
from loglens.operators import oracle_sql as q

# Event line shapes, as written by the resource manager client and the driver.
RESOURCE_REQUEST = (
    r"Will request (\d+) executor containers, each with (\d+) cores and (\d+) MB memory "
    r"including (\d+) MB overhead"
)
FINISHED_TASK = r"Finished task (\d+)\.(\d+) in stage (\d+)\.(\d+) \(TID (\d+)\) in (\d+) ms on (\S+)(?:\s|$)"
INPUT_SPLIT = r"(?s)Input split: (.+):(\d+)\+(\d+)\r?\z"
PYTHON_TIMES = r"Times: total = (\d+), boot = (\d+), init = (\d+), finish = (\d+)"
MEMORY_BLOCK = (
    r"stored as values in memory \(estimated size (\d+(?:\.\d+)?) (B|KB|MB|GB), "
    r"free (\d+(?:\.\d+)?) (B|KB|MB|GB)\)"
)
LAUNCH = r"Launching container (container_(\d+)_(\d+)_(\d+)_(\d+)) on host ([^ \r]+)"
LAUNCH_HOST = r"Launching container (container_\d+_\d+_\d+_\d+) on host ([^ ,]+)"
STARTING_TASK_HOST = r"Starting task (\d+)\.(\d+) in stage (\d+)\.(\d+) \(TID (\d+), ([^ ,]+), "
FINAL_STATUS = r"Final app status: ([A-Z]+), exitCode: (-?\d+)"
LOST_TASK = r"Lost task (\d+)\.(\d+) in stage (\d+)\.(\d+) \(TID (\d+), ([^ ,]+), executor ([^)]*)\): ([^ (]*)"
FAILED_CONTAINER = r"Container marked as failed: (container_\d+_\d+_\d+_\d+)\. Exit status: (-?\d+)\."

# Size units of memory lines, in megabytes (1 KB = 1024 B, 1 MB = 1024 KB, 1 GB = 1024 MB).
UNIT_MB = {"B": 1.0 / (1024 * 1024), "KB": 1.0 / 1024, "MB": 1.0, "GB": 1024.0}


def event_lines(lines: DataFrame, marker: str, pattern: str, distinct: bool = True) -> DataFrame:
    """Lines containing ``marker`` and matching ``pattern``, one per position.

    The literal marker test runs first, so the regex and the de-duplication
    shuffle see only candidate lines.
    """
    hits = lines.where(F.col("value").contains(marker)).where(F.col("value").rlike(pattern))
    if distinct:
        hits = hits.dropDuplicates(["file_path", "line_no"])
    return hits


def _group(pattern: str, i: int, cast: str | None = "bigint") -> Column:
    g = F.regexp_extract(F.col("value"), pattern, i)
    return g.try_cast(cast) if cast else g


def executor_resource_requests(lines: DataFrame) -> DataFrame:
    """Per application: executor allocation requests and the largest demands."""
    ev = event_lines(lines, "Will request", RESOURCE_REQUEST).select(
        logs.application_id().alias("application_id"),
        _group(RESOURCE_REQUEST, 1).alias("n"),
        _group(RESOURCE_REQUEST, 2).alias("c"),
        _group(RESOURCE_REQUEST, 3).alias("m"),
        _group(RESOURCE_REQUEST, 4).alias("o"),
    )
    return ev.groupBy("application_id").agg(
        F.count(F.lit(1)).alias("request_lines"),
        F.max("n").alias("max_executors"),
        F.max("c").alias("max_cores"),
        F.max("m").alias("max_memory_mb"),
        F.max("o").alias("overhead_mb"),
        F.max(F.col("n") * F.col("c")).alias("max_core_demand"),
        F.max(F.col("n") * F.col("m")).alias("max_memory_demand_mb"),
    )


def task_durations(lines: DataFrame) -> DataFrame:
    """Every finished task a driver reported: stage, index, id, duration, host."""
    ev = event_lines(lines, "Finished task", FINISHED_TASK)
    return ev.select(
        "file_path",
        "line_no",
        logs.application_id().alias("application_id"),
        _group(FINISHED_TASK, 3).alias("stage"),
        _group(FINISHED_TASK, 1).alias("task_index"),
        _group(FINISHED_TASK, 5).alias("tid"),
        _group(FINISHED_TASK, 6).alias("duration_ms"),
        F.lower(_group(FINISHED_TASK, 7, None)).alias("host"),
        logs.log_time("value").alias("log_time"),
    )


def stage_task_skew(tasks: DataFrame) -> DataFrame:
    """Per application and stage: tasks, lower median and max time, max/median.

    The exact lower median is ``percentile_disc(0.5)``, whose per-group state
    holds one counter per distinct duration, not every task.
    """
    return tasks.groupBy("application_id", "stage").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY duration_ms)").cast("bigint").alias("median_ms"),
        F.max("duration_ms").alias("max_ms"),
    ).withColumn(
        "skew", F.try_divide(F.col("max_ms").cast("double"), F.col("median_ms").cast("double"))
    ).withColumn("skew", F.when(F.col("median_ms") != 0, F.col("skew")))


def approx_task_duration_quantiles(tasks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per application: task count and approximate p50, p90, p99 of duration.

    ``percentile_approx`` keeps a bounded-size quantile sketch per group; with
    ``accuracy`` 10 000 the rank error is at most n / 10 000.
    """
    qs = F.percentile_approx("duration_ms", [0.5, 0.9, 0.99], accuracy)
    return tasks.groupBy("application_id").agg(
        F.count(F.lit(1)).alias("tasks"), qs.alias("q")
    ).select(
        "application_id",
        "tasks",
        F.col("q")[0].cast("bigint").alias("p50_ms"),
        F.col("q")[1].cast("bigint").alias("p90_ms"),
        F.col("q")[2].cast("bigint").alias("p99_ms"),
    )


def input_split_volume(lines: DataFrame) -> DataFrame:
    """Per application: input splits read, bytes, distinct inputs, largest split."""
    ev = event_lines(lines, "Input split: ", INPUT_SPLIT).select(
        logs.application_id().alias("application_id"),
        _group(INPUT_SPLIT, 1, None).alias("location"),
        _group(INPUT_SPLIT, 3).alias("length"),
    )
    return ev.groupBy("application_id").agg(
        F.count(F.lit(1)).alias("splits"),
        F.sum("length").alias("total_bytes"),
        F.count_distinct("location").alias("distinct_inputs"),
        F.max("length").alias("max_split_bytes"),
    )


def python_runner_timings(lines: DataFrame) -> DataFrame:
    """Per application: python worker timing lines, total and mean phase times."""
    ev = event_lines(lines, "Times: total = ", PYTHON_TIMES).select(
        logs.application_id().alias("application_id"),
        *[_group(PYTHON_TIMES, i).alias(n) for i, n in enumerate(["a", "b", "c", "d"], start=1)],
    )
    return ev.groupBy("application_id").agg(
        F.count(F.lit(1)).alias("timing_lines"),
        F.sum("a").alias("total_ms"),
        F.avg("a").alias("mean_total_ms"),
        F.avg("b").alias("mean_boot_ms"),
        F.avg("c").alias("mean_init_ms"),
        F.avg("d").alias("mean_finish_ms"),
        F.try_divide(F.sum("b").cast("double"), F.sum("a").cast("double")).alias("boot_share"),
    ).withColumn("boot_share", F.when(F.col("total_ms") != 0, F.col("boot_share")))


def _to_mb(amount: Column, unit: Column) -> Column:
    factor = F.coalesce(*[F.when(unit == u, F.lit(f)) for u, f in UNIT_MB.items()])
    return amount * factor


def memory_block_usage(lines: DataFrame) -> DataFrame:
    """Per application: blocks cached in executor memory and their sizes in MB."""
    ev = event_lines(lines, "stored as values in memory", MEMORY_BLOCK).select(
        logs.application_id().alias("application_id"),
        _to_mb(_group(MEMORY_BLOCK, 1, "double"), _group(MEMORY_BLOCK, 2, None)).alias("x"),
        _to_mb(_group(MEMORY_BLOCK, 3, "double"), _group(MEMORY_BLOCK, 4, None)).alias("y"),
    )
    return ev.groupBy("application_id").agg(
        F.count(F.lit(1)).alias("blocks"),
        F.sum("x").alias("stored_mb"),
        F.max("x").alias("largest_block_mb"),
        F.min("y").alias("min_free_mb"),
    )


def container_launches(lines: DataFrame) -> DataFrame:
    """``container, cluster_id, application_id, host`` of each launch line."""
    ev = lines.where(F.col("value").contains("Launching container")).where(F.col("value").rlike(LAUNCH))
    return ev.select(
        _group(LAUNCH, 1, None).alias("container"),
        _group(LAUNCH, 2, None).alias("cluster_id"),
        F.concat(F.lit("application_"), _group(LAUNCH, 2, None), F.lit("_"), _group(LAUNCH, 3, None)).alias(
            "application_id"
        ),
        F.lower(_group(LAUNCH, 6, None)).alias("host"),
    )


def containers_per_host(lines: DataFrame) -> DataFrame:
    """Per worker host: distinct containers, applications and clusters launched on it."""
    return container_launches(lines).groupBy("host").agg(
        F.count_distinct("container").alias("containers"),
        F.count_distinct("application_id").alias("applications"),
        F.count_distinct("cluster_id").alias("clusters"),
    )


def host_mentions(lines: DataFrame) -> DataFrame:
    """``file_path, host`` from container launch and task start lines (host in lower case)."""
    value = F.col("value")
    launch, start = value.contains("Launching container"), value.contains("Starting task")
    hosts = F.array(
        F.when(launch & value.rlike(LAUNCH_HOST), F.lower(_group(LAUNCH_HOST, 2, None))),
        F.when(start & value.rlike(STARTING_TASK_HOST), F.lower(_group(STARTING_TASK_HOST, 6, None))),
    )
    # One pass over the log; a line that is of both kinds counts twice.
    return lines.where(launch | start).select("file_path", F.explode(F.array_compact(hosts)).alias("host"))


def approx_distinct_hosts_per_cluster(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per cluster: HyperLogLog++ estimate of distinct hosts and exact line count."""
    return (
        host_mentions(lines)
        .select(logs.cluster_id().alias("cluster_id"), "host")
        .groupBy("cluster_id")
        .agg(
            F.approx_count_distinct("host", rsd).cast("bigint").alias("approx_hosts"),
            F.count(F.lit(1)).alias("exact_lines"),
        )
    )


def final_statuses(lines: DataFrame) -> DataFrame:
    """Per application: the status line with the latest time (then path, line)."""
    ev = event_lines(lines, "Final app status: ", FINAL_STATUS).select(
        logs.application_id().alias("application_id"),
        logs.log_time("value").alias("t"),
        "file_path",
        "line_no",
        _group(FINAL_STATUS, 1, None).alias("final_status"),
        _group(FINAL_STATUS, 2, "int").alias("exit_code"),
    )
    order = F.struct("t", "file_path", "line_no")
    return ev.groupBy("application_id").agg(
        F.max_by(F.struct("final_status", "exit_code"), order).alias("s")
    ).select("application_id", "s.final_status", "s.exit_code")


def application_outcomes(lines: DataFrame, timeline: DataFrame) -> DataFrame:
    """Each timeline application's final status, exit code, run time and failure flag."""
    status = final_statuses(lines)
    joined = timeline.join(status, "application_id", "left")
    final = F.coalesce(F.col("final_status"), F.lit("UNKNOWN"))
    return joined.select(
        "cluster_id",
        "application_id",
        final.alias("final_status"),
        F.col("exit_code"),
        seconds_between("start_time", "end_time").cast("double").alias("duration_sec"),
        final.isin("FAILED", "KILLED").alias("failed"),
    )


def failures_per_cluster(outcomes: DataFrame) -> DataFrame:
    """Per cluster: applications and how many failed or were killed."""
    return outcomes.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if("failed").cast("bigint").alias("failed_applications"),
    )


def lost_tasks_by_host(lines: DataFrame) -> DataFrame:
    """Per host and reason: lost tasks and distinct applications affected."""
    ev = event_lines(lines, "Lost task", LOST_TASK).select(
        F.lower(_group(LOST_TASK, 6, None)).alias("host"),
        _group(LOST_TASK, 8, None).alias("reason"),
        logs.application_id().alias("application_id"),
    )
    return ev.groupBy("host", "reason").agg(
        F.count(F.lit(1)).alias("lost_tasks"),
        F.count_distinct("application_id").alias("applications"),
    )


def failed_container_exits(lines: DataFrame) -> DataFrame:
    """Per application and exit status: failure lines and distinct containers."""
    ev = event_lines(lines, "Container marked as failed", FAILED_CONTAINER).select(
        logs.application_id().alias("application_id"),
        _group(FAILED_CONTAINER, 2, "int").alias("exit_status"),
        _group(FAILED_CONTAINER, 1, None).alias("container"),
    )
    return ev.groupBy("application_id", "exit_status").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("container").alias("containers"),
    )


# ------------------------------------------------------------------ DuckDB checks

def _dedup(marker: str, pattern: str) -> str:
    return (
        "(SELECT DISTINCT ON (file_path, line_no) * FROM container_log_lines "
        f"WHERE contains(value, '{marker}') AND regexp_matches(value, '{pattern}'))"
    )


def _duck(p: str) -> str:
    return p.replace(r"\d", "[0-9]")


EXECUTOR_RESOURCE_REQUESTS_SQL = f"""
WITH e AS (SELECT {q.APPLICATION_ID} AS application_id,
                  CAST(regexp_extract(value, '{_duck(RESOURCE_REQUEST)}', 1) AS BIGINT) AS n,
                  CAST(regexp_extract(value, '{_duck(RESOURCE_REQUEST)}', 2) AS BIGINT) AS c,
                  CAST(regexp_extract(value, '{_duck(RESOURCE_REQUEST)}', 3) AS BIGINT) AS m,
                  CAST(regexp_extract(value, '{_duck(RESOURCE_REQUEST)}', 4) AS BIGINT) AS o
           FROM {_dedup('Will request', _duck(RESOURCE_REQUEST))})
SELECT application_id, count(*) AS request_lines, max(n) AS max_executors, max(c) AS max_cores,
       max(m) AS max_memory_mb, max(o) AS overhead_mb, max(n * c) AS max_core_demand,
       max(n * m) AS max_memory_demand_mb
FROM e GROUP BY 1
"""

_FT = _duck(FINISHED_TASK)
TASK_DURATIONS_SQL = f"""
SELECT file_path, line_no, {q.APPLICATION_ID} AS application_id,
       CAST(regexp_extract(value, '{_FT}', 3) AS BIGINT) AS stage,
       CAST(regexp_extract(value, '{_FT}', 1) AS BIGINT) AS task_index,
       CAST(regexp_extract(value, '{_FT}', 5) AS BIGINT) AS tid,
       CAST(regexp_extract(value, '{_FT}', 6) AS BIGINT) AS duration_ms,
       lower(regexp_extract(value, '{_FT}', 7)) AS host,
       {q.LOG_TIME} AS log_time
FROM {_dedup('Finished task', _FT)}
"""

STAGE_TASK_SKEW_SQL = f"""
SELECT application_id, stage, count(*) AS tasks,
       CAST(quantile_disc(duration_ms, 0.5) AS BIGINT) AS median_ms, max(duration_ms) AS max_ms,
       CASE WHEN quantile_disc(duration_ms, 0.5) <> 0
            THEN max(duration_ms) / quantile_disc(duration_ms, 0.5) END AS skew
FROM ({TASK_DURATIONS_SQL}) GROUP BY 1, 2
"""

_IS = _duck(INPUT_SPLIT)
INPUT_SPLIT_VOLUME_SQL = f"""
SELECT {q.APPLICATION_ID} AS application_id, count(*) AS splits,
       CAST(sum(CAST(regexp_extract(value, '{_IS}', 3) AS BIGINT)) AS BIGINT) AS total_bytes,
       count(DISTINCT regexp_extract(value, '{_IS}', 1)) AS distinct_inputs,
       max(CAST(regexp_extract(value, '{_IS}', 3) AS BIGINT)) AS max_split_bytes
FROM {_dedup('Input split: ', _IS)} GROUP BY 1
"""

_PT = _duck(PYTHON_TIMES)
PYTHON_RUNNER_TIMINGS_SQL = f"""
WITH e AS (SELECT {q.APPLICATION_ID} AS application_id,
                  CAST(regexp_extract(value, '{_PT}', 1) AS BIGINT) AS a,
                  CAST(regexp_extract(value, '{_PT}', 2) AS BIGINT) AS b,
                  CAST(regexp_extract(value, '{_PT}', 3) AS BIGINT) AS c,
                  CAST(regexp_extract(value, '{_PT}', 4) AS BIGINT) AS d
           FROM {_dedup('Times: total = ', _PT)})
SELECT application_id, count(*) AS timing_lines, CAST(sum(a) AS BIGINT) AS total_ms,
       avg(a) AS mean_total_ms, avg(b) AS mean_boot_ms, avg(c) AS mean_init_ms, avg(d) AS mean_finish_ms,
       CASE WHEN sum(a) <> 0 THEN sum(b) / sum(a) END AS boot_share
FROM e GROUP BY 1
"""

_MB = _duck(MEMORY_BLOCK)
MEMORY_BLOCK_USAGE_SQL = f"""
WITH e AS (SELECT {q.APPLICATION_ID} AS application_id,
                  CAST(regexp_extract(value, '{_MB}', 1) AS DOUBLE) *
                    CASE regexp_extract(value, '{_MB}', 2) WHEN 'B' THEN 1.0 / 1048576 WHEN 'KB' THEN 1.0 / 1024
                      WHEN 'MB' THEN 1.0 ELSE 1024.0 END AS x,
                  CAST(regexp_extract(value, '{_MB}', 3) AS DOUBLE) *
                    CASE regexp_extract(value, '{_MB}', 4) WHEN 'B' THEN 1.0 / 1048576 WHEN 'KB' THEN 1.0 / 1024
                      WHEN 'MB' THEN 1.0 ELSE 1024.0 END AS y
           FROM {_dedup('stored as values in memory', _MB)})
SELECT application_id, count(*) AS blocks, sum(x) AS stored_mb, max(x) AS largest_block_mb, min(y) AS min_free_mb
FROM e GROUP BY 1
"""

_LA = _duck(LAUNCH)
CONTAINERS_PER_HOST_SQL = f"""
SELECT lower(regexp_extract(value, '{_LA}', 6)) AS host,
       count(DISTINCT regexp_extract(value, '{_LA}', 1)) AS containers,
       count(DISTINCT 'application_' || regexp_extract(value, '{_LA}', 2) || '_' || regexp_extract(value, '{_LA}', 3)) AS applications,
       count(DISTINCT regexp_extract(value, '{_LA}', 2)) AS clusters
FROM container_log_lines WHERE regexp_matches(value, '{_LA}') GROUP BY 1
"""

APPROX_DISTINCT_HOSTS_EXACT_SQL = f"""
WITH h AS (
  SELECT file_path, lower(regexp_extract(value, '{_duck(LAUNCH_HOST)}', 2)) AS host FROM container_log_lines
  WHERE regexp_matches(value, '{_duck(LAUNCH_HOST)}')
  UNION ALL
  SELECT file_path, lower(regexp_extract(value, '{_duck(STARTING_TASK_HOST)}', 6)) FROM container_log_lines
  WHERE regexp_matches(value, '{_duck(STARTING_TASK_HOST)}'))
SELECT {q.CLUSTER_ID} AS cluster_id, count(DISTINCT host) AS approx_hosts, count(*) AS exact_lines FROM h GROUP BY 1
"""

_FS = _duck(FINAL_STATUS)
APPLICATION_OUTCOMES_SQL = f"""
WITH t AS ({q.TIMELINE}),
s AS (SELECT {q.APPLICATION_ID} AS application_id,
             arg_max(struct_pack(st := regexp_extract(value, '{_FS}', 1),
                                 ec := CAST(regexp_extract(value, '{_FS}', 2) AS INTEGER)),
                     struct_pack(t := {q.LOG_TIME}, f := file_path, l := line_no)) AS s
      FROM {_dedup('Final app status: ', _FS)} GROUP BY 1)
SELECT t.cluster_id, t.application_id, coalesce(s.s.st, 'UNKNOWN') AS final_status, s.s.ec AS exit_code,
       CAST(date_diff('second', start_time, end_time) AS DOUBLE) AS duration_sec,
       coalesce(s.s.st, 'UNKNOWN') IN ('FAILED', 'KILLED') AS failed
FROM t LEFT JOIN s USING (application_id)
"""

_LT = _duck(LOST_TASK)
LOST_TASKS_BY_HOST_SQL = f"""
SELECT lower(regexp_extract(value, '{_LT}', 6)) AS host, regexp_extract(value, '{_LT}', 8) AS reason,
       count(*) AS lost_tasks, count(DISTINCT {q.APPLICATION_ID}) AS applications
FROM {_dedup('Lost task', _LT)} GROUP BY 1, 2
"""

_FC = _duck(FAILED_CONTAINER)
FAILED_CONTAINER_EXITS_SQL = f"""
SELECT {q.APPLICATION_ID} AS application_id, CAST(regexp_extract(value, '{_FC}', 2) AS INTEGER) AS exit_status,
       count(*) AS events, count(DISTINCT regexp_extract(value, '{_FC}', 1)) AS containers
FROM {_dedup('Container marked as failed', _FC)} GROUP BY 1, 2
"""


# ------------------------------------------------------- stages, shuffles, broadcasts

STAGE_FINISHED = r"(ResultStage|ShuffleMapStage) (\d+) \((\S+) at ([^)]*)\) finished in (\d+(?:\.\d+)?) s"
SHUFFLE_FETCH = r"Getting (\d+) non-empty blocks out of (\d+) blocks"
BROADCAST_READ = r"Reading broadcast variable (\d+) took (\d+) ms"
TASK_EXCEPTION = r"Exception in task (\d+)\.(\d+) in stage (\d+)\.(\d+) \(TID (\d+)\)"
SLOW_WORKER = r"slow worker response after (\d+) s"


def stage_completion_times(lines: DataFrame) -> DataFrame:
    """Every stage a driver reported finished: kind, operation, call site, seconds, time."""
    ev = event_lines(lines, "DAGScheduler: ", STAGE_FINISHED)
    return ev.select(
        "file_path",
        "line_no",
        logs.application_id().alias("application_id"),
        _group(STAGE_FINISHED, 2).alias("stage"),
        _group(STAGE_FINISHED, 1, None).alias("stage_kind"),
        _group(STAGE_FINISHED, 3, None).alias("operation"),
        _group(STAGE_FINISHED, 4, None).alias("call_site"),
        _group(STAGE_FINISHED, 5, "double").alias("seconds"),
        logs.log_time("value").alias("finished_at"),
    )


def shuffle_fetch_volume(lines: DataFrame) -> DataFrame:
    """Per application: shuffle fetch requests, blocks asked for and non-empty blocks."""
    ev = event_lines(lines, "non-empty blocks out of", SHUFFLE_FETCH).select(
        logs.application_id().alias("application_id"),
        _group(SHUFFLE_FETCH, 1).alias("nonempty"),
        _group(SHUFFLE_FETCH, 2).alias("blocks"),
    )
    return ev.groupBy("application_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.sum("blocks").alias("total_blocks"),
        F.sum("nonempty").alias("nonempty_blocks"),
        F.try_divide(F.sum("nonempty").cast("double"), F.sum("blocks").cast("double")).alias("nonempty_share"),
    )


def broadcast_read_times(lines: DataFrame) -> DataFrame:
    """Per application: broadcast variable reads by executors and their time."""
    ev = event_lines(lines, "Reading broadcast variable", BROADCAST_READ).select(
        logs.application_id().alias("application_id"),
        _group(BROADCAST_READ, 1).alias("variable"),
        _group(BROADCAST_READ, 2).alias("ms"),
    )
    return ev.groupBy("application_id").agg(
        F.count(F.lit(1)).alias("reads"),
        F.count_distinct("variable").alias("variables"),
        F.sum("ms").alias("total_ms"),
        F.max("ms").alias("max_ms"),
        F.avg("ms").alias("mean_ms"),
    )


def task_exceptions_by_stage(lines: DataFrame) -> DataFrame:
    """Per application and stage: executor task exceptions and distinct failing task ids."""
    ev = event_lines(lines, "Exception in task", TASK_EXCEPTION).select(
        logs.application_id().alias("application_id"),
        _group(TASK_EXCEPTION, 3).alias("stage"),
        _group(TASK_EXCEPTION, 5).alias("tid"),
    )
    return ev.groupBy("application_id", "stage").agg(
        F.count(F.lit(1)).alias("exceptions"),
        F.count_distinct("tid").alias("tasks"),
    )


def slow_python_workers(lines: DataFrame) -> DataFrame:
    """Per application: warnings of slow python worker responses and the longest wait."""
    ev = event_lines(lines, "slow worker response", SLOW_WORKER).select(
        logs.application_id().alias("application_id"),
        _group(SLOW_WORKER, 1).alias("sec"),
    )
    return ev.groupBy("application_id").agg(
        F.count(F.lit(1)).alias("warnings"),
        F.max("sec").alias("max_wait_sec"),
        F.sum("sec").alias("total_wait_sec"),
    )


_SF = _duck(STAGE_FINISHED)
STAGE_COMPLETION_TIMES_SQL = f"""
SELECT file_path, line_no, {q.APPLICATION_ID} AS application_id,
       CAST(regexp_extract(value, '{_SF}', 2) AS BIGINT) AS stage, regexp_extract(value, '{_SF}', 1) AS stage_kind,
       regexp_extract(value, '{_SF}', 3) AS operation, regexp_extract(value, '{_SF}', 4) AS call_site,
       CAST(regexp_extract(value, '{_SF}', 5) AS DOUBLE) AS seconds, {q.LOG_TIME} AS finished_at
FROM {_dedup('DAGScheduler: ', _SF)}
"""

_SH = _duck(SHUFFLE_FETCH)
SHUFFLE_FETCH_VOLUME_SQL = f"""
SELECT {q.APPLICATION_ID} AS application_id, count(*) AS fetches,
       CAST(sum(CAST(regexp_extract(value, '{_SH}', 2) AS BIGINT)) AS BIGINT) AS total_blocks,
       CAST(sum(CAST(regexp_extract(value, '{_SH}', 1) AS BIGINT)) AS BIGINT) AS nonempty_blocks,
       sum(CAST(regexp_extract(value, '{_SH}', 1) AS BIGINT)) / nullif(sum(CAST(regexp_extract(value, '{_SH}', 2) AS BIGINT)), 0) AS nonempty_share
FROM {_dedup('non-empty blocks out of', _SH)} GROUP BY 1
"""

_BR = _duck(BROADCAST_READ)
BROADCAST_READ_TIMES_SQL = f"""
SELECT {q.APPLICATION_ID} AS application_id, count(*) AS reads,
       count(DISTINCT regexp_extract(value, '{_BR}', 1)) AS variables,
       CAST(sum(CAST(regexp_extract(value, '{_BR}', 2) AS BIGINT)) AS BIGINT) AS total_ms,
       max(CAST(regexp_extract(value, '{_BR}', 2) AS BIGINT)) AS max_ms,
       avg(CAST(regexp_extract(value, '{_BR}', 2) AS BIGINT)) AS mean_ms
FROM {_dedup('Reading broadcast variable', _BR)} GROUP BY 1
"""

_TE = _duck(TASK_EXCEPTION)
TASK_EXCEPTIONS_BY_STAGE_SQL = f"""
SELECT {q.APPLICATION_ID} AS application_id, CAST(regexp_extract(value, '{_TE}', 3) AS BIGINT) AS stage,
       count(*) AS exceptions, count(DISTINCT regexp_extract(value, '{_TE}', 5)) AS tasks
FROM {_dedup('Exception in task', _TE)} GROUP BY 1, 2
"""

_SW = _duck(SLOW_WORKER)
SLOW_PYTHON_WORKERS_SQL = f"""
SELECT {q.APPLICATION_ID} AS application_id, count(*) AS warnings,
       max(CAST(regexp_extract(value, '{_SW}', 1) AS BIGINT)) AS max_wait_sec,
       CAST(sum(CAST(regexp_extract(value, '{_SW}', 1) AS BIGINT)) AS BIGINT) AS total_wait_sec
FROM {_dedup('slow worker response', _SW)} GROUP BY 1
"""


RECEIVED_CONTAINERS = r"Received (\d+) containers from YARN, launching executors on (\d+) of them"
PENDING_ALLOCATIONS = r"Reporter thread heartbeat, (\d+) pending allocations"
_ALLOCATION_MARKERS = [
    "Will request",
    "Received ",
    "Launching container",
    "pending allocations",
    "Container marked as failed",
]


def executor_allocation_progress(lines: DataFrame) -> DataFrame:
    """Per application: how the resource manager served its executor requests.

    One pass: lines carrying any allocation marker are kept, de-duplicated,
    and every measure is a conditional aggregate of the same ``groupBy``.
    """
    any_marker = None
    for m in _ALLOCATION_MARKERS:
        c = F.col("value").contains(m)
        any_marker = c if any_marker is None else (any_marker | c)
    ev = lines.where(any_marker).dropDuplicates(["file_path", "line_no"])
    v = F.col("value")
    requested = F.when(v.rlike(RESOURCE_REQUEST), _group(RESOURCE_REQUEST, 1))
    received = F.when(v.rlike(RECEIVED_CONTAINERS), _group(RECEIVED_CONTAINERS, 1))
    launched = F.when(v.rlike(RECEIVED_CONTAINERS), _group(RECEIVED_CONTAINERS, 2))
    pending = F.when(v.rlike(PENDING_ALLOCATIONS), _group(PENDING_ALLOCATIONS, 1))
    out = ev.select(
        logs.application_id().alias("application_id"),
        requested.alias("requested"),
        received.alias("received"),
        launched.alias("launched"),
        pending.alias("pending"),
        v.rlike(LAUNCH_HOST).alias("is_launch"),
        v.rlike(FAILED_CONTAINER).alias("is_failed"),
    ).groupBy("application_id").agg(
        F.count("requested").alias("request_lines"),
        F.max("requested").alias("max_requested"),
        F.coalesce(F.sum("received"), F.lit(0)).cast("bigint").alias("received_containers"),
        F.coalesce(F.sum("launched"), F.lit(0)).cast("bigint").alias("launched_executors"),
        F.count_if("is_launch").cast("bigint").alias("container_launches"),
        F.max("pending").alias("max_pending"),
        F.count_if("is_failed").cast("bigint").alias("failed_containers"),
    )
    return out.withColumn(
        "launch_share",
        F.try_divide(F.col("launched_executors").cast("double"), F.col("received_containers").cast("double")),
    )


_RC = _duck(RECEIVED_CONTAINERS)
_PA = _duck(PENDING_ALLOCATIONS)
_RR = _duck(RESOURCE_REQUEST)
EXECUTOR_ALLOCATION_PROGRESS_SQL = f"""
WITH e AS (SELECT DISTINCT ON (file_path, line_no) * FROM container_log_lines
           WHERE contains(value, 'Will request') OR contains(value, 'Received ') OR contains(value, 'Launching container')
              OR contains(value, 'pending allocations') OR contains(value, 'Container marked as failed')),
f AS (SELECT {q.APPLICATION_ID} AS application_id,
             CASE WHEN regexp_matches(value, '{_RR}') THEN CAST(regexp_extract(value, '{_RR}', 1) AS BIGINT) END AS requested,
             CASE WHEN regexp_matches(value, '{_RC}') THEN CAST(regexp_extract(value, '{_RC}', 1) AS BIGINT) END AS received,
             CASE WHEN regexp_matches(value, '{_RC}') THEN CAST(regexp_extract(value, '{_RC}', 2) AS BIGINT) END AS launched,
             CASE WHEN regexp_matches(value, '{_PA}') THEN CAST(regexp_extract(value, '{_PA}', 1) AS BIGINT) END AS pending,
             regexp_matches(value, '{_duck(LAUNCH_HOST)}') AS is_launch,
             regexp_matches(value, '{_duck(FAILED_CONTAINER)}') AS is_failed
      FROM e)
SELECT application_id, count(requested) AS request_lines, max(requested) AS max_requested,
       CAST(coalesce(sum(received), 0) AS BIGINT) AS received_containers,
       CAST(coalesce(sum(launched), 0) AS BIGINT) AS launched_executors,
       count(*) FILTER (WHERE is_launch) AS container_launches, max(pending) AS max_pending,
       count(*) FILTER (WHERE is_failed) AS failed_containers,
       CAST(coalesce(sum(launched), 0) AS DOUBLE) / nullif(coalesce(sum(received), 0), 0) AS launch_share
FROM f GROUP BY 1
"""


_HOST_MARKERS = ["Launching container", "Starting task", "Finished task", "Lost task"]


def cluster_host_load(lines: DataFrame) -> DataFrame:
    """Per cluster and worker host: containers launched, tasks started, finished and lost, task time.

    One pass: candidate lines are de-duplicated once and every measure is a
    conditional aggregate; the host comes from whichever event the line is.
    """
    any_marker = None
    for m in _HOST_MARKERS:
        c = F.col("value").contains(m)
        any_marker = c if any_marker is None else (any_marker | c)
    ev = lines.where(any_marker).dropDuplicates(["file_path", "line_no"])
    v = F.col("value")
    # Each line is one kind of event, tested in this order.
    kind = (
        F.when(v.rlike(LAUNCH_HOST), "launch")
        .when(v.rlike(STARTING_TASK_HOST), "start")
        .when(v.rlike(FINISHED_TASK), "finish")
        .when(v.rlike(LOST_TASK), "lost")
    )
    host = (
        F.when(F.col("kind") == "launch", _group(LAUNCH_HOST, 2, None))
        .when(F.col("kind") == "start", _group(STARTING_TASK_HOST, 6, None))
        .when(F.col("kind") == "finish", _group(FINISHED_TASK, 7, None))
        .when(F.col("kind") == "lost", _group(LOST_TASK, 6, None))
    )
    tagged = (
        ev.withColumn("kind", kind)
        .select(
            logs.cluster_id().alias("cluster_id"),
            F.lower(host).alias("host"),
            "kind",
            F.when(F.col("kind") == "finish", _group(FINISHED_TASK, 6)).alias("ms"),
        )
        .where(F.col("host").isNotNull())
    )
    return tagged.groupBy("cluster_id", "host").agg(
        *[
            F.count_if(F.col("kind") == k).cast("bigint").alias(name)
            for k, name in [
                ("launch", "containers_launched"),
                ("start", "tasks_started"),
                ("finish", "tasks_finished"),
                ("lost", "tasks_lost"),
            ]
        ],
        F.coalesce(F.sum("ms"), F.lit(0)).cast("bigint").alias("task_ms"),
    )


CLUSTER_HOST_LOAD_SQL = f"""
WITH e AS (SELECT DISTINCT ON (file_path, line_no) * FROM container_log_lines
           WHERE contains(value, 'Launching container') OR contains(value, 'Starting task')
              OR contains(value, 'Finished task') OR contains(value, 'Lost task')),
f AS (SELECT {q.CLUSTER_ID} AS cluster_id,
             regexp_matches(value, '{_duck(LAUNCH_HOST)}') AS launch,
             regexp_matches(value, '{_duck(STARTING_TASK_HOST)}') AS start,
             regexp_matches(value, '{_duck(FINISHED_TASK)}') AS finish,
             regexp_matches(value, '{_duck(LOST_TASK)}') AS lost, value FROM e),
g AS (SELECT cluster_id, launch, start, finish, lost,
             lower(CASE WHEN launch THEN regexp_extract(value, '{_duck(LAUNCH_HOST)}', 2)
                        WHEN start THEN regexp_extract(value, '{_duck(STARTING_TASK_HOST)}', 6)
                        WHEN finish THEN regexp_extract(value, '{_duck(FINISHED_TASK)}', 7)
                        WHEN lost THEN regexp_extract(value, '{_duck(LOST_TASK)}', 6) END) AS host,
             CASE WHEN finish THEN CAST(regexp_extract(value, '{_duck(FINISHED_TASK)}', 6) AS BIGINT) END AS ms
      FROM f)
SELECT cluster_id, host, count(*) FILTER (WHERE launch) AS containers_launched,
       count(*) FILTER (WHERE start AND NOT launch) AS tasks_started,
       count(*) FILTER (WHERE finish AND NOT launch AND NOT start) AS tasks_finished,
       count(*) FILTER (WHERE lost AND NOT launch AND NOT start AND NOT finish) AS tasks_lost,
       CAST(coalesce(sum(ms), 0) AS BIGINT) AS task_ms
FROM g WHERE host IS NOT NULL GROUP BY 1, 2
"""
