"""Jobs and tasks that took longer than usual, and who used the cluster, from application event logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions import logs
from loglens.operators.event_logs import _EVENTS, EVENT_LOG_INGEST_SQL, EXECUTOR_ADDED, read_events
from loglens.operators.ranking import running_total

APPLICATION_START, APPLICATION_END = "SparkListenerApplicationStart", "SparkListenerApplicationEnd"

_DAY_MS = 86_400_000
_JOB_FIELDS = """
`Event` string, `Timestamp` bigint, `App Name` string, `User` string, `Executor ID` string,
`Executor Info` struct<`Total Cores` bigint>, `Task Info` struct<`Finish Time` bigint>
"""


def lower_medians(values: DataFrame, group: str, value: str) -> DataFrame:
    """``group, median``: of every group's ``n`` values in ascending order the one at position ``ceil(n / 2)``.

    Equal values are counted first, and a running count over them finds the
    middle, so a group may be larger than a task.  NULL groups and values are left out.
    """
    counts = values.where(F.col(group).isNotNull() & F.col(value).isNotNull()).groupBy(group, value).agg(F.count("*").alias("n"))
    passed = running_total(counts, group, [F.col(value)], "n", "passed")
    sizes = passed.groupBy(group).agg(F.max("passed").alias("size"))
    return passed.join(sizes, group).where("2 * passed >= size").groupBy(group).agg(F.min(value).alias("median"))


def straggler_causes(tasks: DataFrame, factor: float = 3) -> DataFrame:
    """Every successful task that ran over ``factor`` times its stage's median, with what may have slowed it.

    The ratios compare its data and its host with the rest of the stage; the
    shares say how much of its time went to garbage collection and to waiting
    for shuffle data.  Read ``tasks`` from a stored table: it is used twice.
    """
    def or_zero(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0))

    # JSON leaves NULL fields out, so a missing host is a host of its own.
    stage, on_host = F.to_json(F.struct("application_id", "stage_id")), F.to_json(F.struct("application_id", "stage_id", "host"))
    ran = tasks.where("end_reason = 'Success' AND run_ms IS NOT NULL").select(
        "*", (or_zero("input_bytes") + or_zero("remote_read_bytes") + or_zero("local_read_bytes")).alias("read_bytes"),
        F.concat(F.lit("run"), stage).alias("run_of"), F.concat(F.lit("read"), stage).alias("read_of"),
        F.concat(F.lit("host"), on_host).alias("host_of"),
    )
    measures = F.explode(F.array(
        F.struct(F.col("run_of").alias("of"), F.col("run_ms").alias("value")),
        F.struct(F.col("read_of").alias("of"), F.col("read_bytes").alias("value")),
        F.struct(F.col("host_of").alias("of"), F.col("run_ms").alias("value")),
    ))
    medians = lower_medians(ran.select(measures.alias("m")).select("m.*"), "of", "value").checkpoint()

    def usual(name: str) -> DataFrame:
        return medians.select(F.col("of").alias(f"{name}_of"), F.col("median").alias(f"usual_{name}"))

    slow = ran.join(usual("run"), "run_of").where(F.col("run_ms") > factor * F.col("usual_run"))
    return slow.join(usual("read"), "read_of").join(usual("host"), "host_of").select(
        "file_path", "line_no", "application_id", "stage_id", "task_id", "host", "run_ms", "read_bytes",
        F.try_divide("run_ms", "usual_run").alias("run_ratio"),
        F.try_divide("read_bytes", "usual_read").alias("data_ratio"),
        F.try_divide("usual_host", "usual_run").alias("host_ratio"),
        F.try_divide(or_zero("gc_ms"), F.col("run_ms")).alias("gc_share"),
        F.try_divide(or_zero("fetch_wait_ms"), F.col("run_ms")).alias("fetch_share"),
    )


def recurring_job_slowdowns(lines: DataFrame, tasks: DataFrame, runs: int = 10) -> DataFrame:
    """Every finished application beside the last ``runs`` earlier ones of its name: its time, its input, and what is usual.

    What is usual is the lower median of the earlier runs.  One task goes
    through the applications of a name in order and holds ``runs`` of them.
    """
    event = F.col("event")
    begun = F.when((event["Event"] == APPLICATION_START) & event["Timestamp"].isNotNull(), F.struct(
        event["Timestamp"].alias("at"), event["App Name"].isNull().alias("unnamed"), event["App Name"].alias("name")
    ))
    ended = F.when(event["Event"] == APPLICATION_END, event["Timestamp"])
    finished = (
        read_events(lines, _JOB_FIELDS).where(event["Event"].isin(APPLICATION_START, APPLICATION_END))
        .groupBy(logs.application_id().alias("application_id")).agg(F.min(begun).alias("begun"), F.max(ended).alias("ended"))
        .where("begun.name IS NOT NULL AND ended IS NOT NULL")
    )
    read = tasks.groupBy("application_id").agg(F.sum("input_bytes").alias("read"))
    jobs = finished.join(read, "application_id", "left").select(
        F.col("begun.name").alias("app_name"), "application_id", F.col("begun.at").alias("start_ms"),
        (F.col("ended") - F.col("begun.at")).alias("duration_ms"), F.coalesce("read", F.lit(0)).alias("input_bytes"),
    )
    earlier = Window.partitionBy("app_name").orderBy("start_ms", "application_id").rowsBetween(-runs, -1)

    def usual(name: str) -> Column:
        found = F.array_sort(F.collect_list(name).over(earlier))
        return F.get(found, F.ceil(F.size(found) / 2).cast("int") - 1)

    return jobs.withColumns({"usual_ms": usual("duration_ms"), "usual_input_bytes": usual("input_bytes")}).withColumn(
        "slowdown", F.try_divide("duration_ms", "usual_ms")
    )


def _month(ms: Column) -> Column:
    """The UTC month of an instant, counted from year 0."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(ms / _DAY_MS).cast("int"))
    return F.year(day) * 12 + F.month(day) - 1


def _month_start(month: Column) -> Column:
    first = F.make_date(F.floor(month / 12).cast("int"), month % 12 + 1, F.lit(1))
    return F.datediff(first, F.lit("1970-01-01").cast("date")).cast("long") * _DAY_MS


def core_hours_by_user(lines: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per UTC month and user: core-hours reserved by executors, and hours that tasks ran.

    An executor is reserved from when it was added until its application's
    last event.  Time is split at the turn of a month; a task counts in the month it finished.
    """
    event = F.col("event")
    added = (event["Event"] == EXECUTOR_ADDED) & event["Executor ID"].isNotNull()
    application = Window.partitionBy("application_id")
    # One row for each executor, and one for all other events of an application.
    parts = (
        read_events(lines, _JOB_FIELDS).where("event IS NOT NULL")
        .groupBy(logs.application_id().alias("application_id"), F.when(added, event["Executor ID"]).alias("executor_id"))
        .agg(
            F.max(F.greatest(event["Timestamp"], event["Task Info"]["Finish Time"])).alias("last"),
            F.min(event["Timestamp"]).alias("since"), F.max(event["Executor Info"]["Total Cores"]).alias("cores"),
            F.min(F.when(event["Event"] == APPLICATION_START, event["User"])).alias("user"),
        )
        .withColumns({"until": F.max("last").over(application), "user": F.coalesce(F.min("user").over(application), F.lit(""))})
    )
    month = F.col("month")
    held = F.least("until", _month_start(month + 1)) - F.greatest("since", _month_start(month))
    reserved = (
        parts.where("executor_id IS NOT NULL AND since < until")
        .select("user", "cores", "since", "until", F.explode(F.sequence(_month(F.col("since")), _month(F.col("until")))).alias("month"))
        .select("user", "month", held.alias("held"), (held * F.coalesce("cores", F.lit(0))).alias("reserved"), F.lit(0).cast("long").alias("worked"))
        .where("held > 0").drop("held")
    )
    ran = tasks.where("finish_ms IS NOT NULL").groupBy("application_id", _month(F.col("finish_ms")).alias("month")).agg(
        F.coalesce(F.sum("run_ms"), F.lit(0)).alias("worked")
    )
    users = parts.groupBy("application_id").agg(F.min("user").alias("user"))
    worked = ran.join(users, "application_id").select("user", "month", F.lit(0).cast("long").alias("reserved"), "worked")
    name = F.date_format(F.make_date(F.floor(month / 12).cast("int"), month % 12 + 1, F.lit(1)), "yyyy-MM")
    return reserved.union(worked).groupBy("month", "user").agg(
        (F.sum("reserved") / 3_600_000).alias("reserved_core_hours"), (F.sum("worked") / 3_600_000).alias("worked_core_hours")
    ).select(name.alias("month"), "user", "reserved_core_hours", "worked_core_hours")


_MIDDLE = "list_sort(list({0}))[CAST(ceil(count(*) / 2) AS BIGINT)]"

STRAGGLER_CAUSES_SQL = f"""
WITH t AS (SELECT *, coalesce(input_bytes, 0) + coalesce(remote_read_bytes, 0) + coalesce(local_read_bytes, 0) AS read_bytes
           FROM ({EVENT_LOG_INGEST_SQL}) WHERE end_reason = 'Success' AND run_ms IS NOT NULL),
s AS (SELECT application_id, stage_id, {_MIDDLE.format('run_ms')} AS run, {_MIDDLE.format('read_bytes')} AS read FROM t GROUP BY 1, 2),
h AS (SELECT application_id, stage_id, host, {_MIDDLE.format('run_ms')} AS run FROM t GROUP BY 1, 2, 3)
SELECT file_path, line_no, t.application_id, t.stage_id, task_id, t.host, run_ms, read_bytes,
       run_ms / nullif(s.run, 0) AS run_ratio, read_bytes / nullif(s.read, 0) AS data_ratio, h.run / nullif(s.run, 0) AS host_ratio,
       coalesce(gc_ms, 0) / nullif(run_ms, 0) AS gc_share, coalesce(fetch_wait_ms, 0) / nullif(run_ms, 0) AS fetch_share
FROM t JOIN s ON t.application_id = s.application_id AND t.stage_id IS NOT DISTINCT FROM s.stage_id
JOIN h ON t.application_id = h.application_id AND t.stage_id IS NOT DISTINCT FROM h.stage_id AND t.host IS NOT DISTINCT FROM h.host
WHERE run_ms > 3 * s.run
"""

RECURRING_JOB_SLOWDOWNS_SQL = f"""
WITH a AS (
  SELECT application_id, arg_min(e->>'App Name', (CAST(e->>'Timestamp' AS BIGINT), e->>'App Name')) FILTER (e->>'Event' = '{APPLICATION_START}') AS app_name,
         min(CAST(e->>'Timestamp' AS BIGINT)) FILTER (e->>'Event' = '{APPLICATION_START}') AS start_ms,
         max(CAST(e->>'Timestamp' AS BIGINT)) FILTER (e->>'Event' = '{APPLICATION_END}') AS end_ms
  FROM ({_EVENTS}) GROUP BY 1),
r AS (SELECT application_id, sum(input_bytes) AS read FROM ({EVENT_LOG_INGEST_SQL}) GROUP BY 1),
j AS (SELECT app_name, application_id, start_ms, end_ms - start_ms AS duration_ms, CAST(coalesce(read, 0) AS BIGINT) AS input_bytes
      FROM a LEFT JOIN r USING (application_id) WHERE app_name IS NOT NULL AND start_ms IS NOT NULL AND end_ms IS NOT NULL),
w AS (SELECT *, list(duration_ms) OVER last AS d, list(input_bytes) OVER last AS b FROM j
      WINDOW last AS (PARTITION BY app_name ORDER BY start_ms, application_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING))
SELECT app_name, application_id, start_ms, duration_ms, input_bytes,
       list_sort(d)[CAST(ceil(len(d) / 2) AS BIGINT)] AS usual_ms, list_sort(b)[CAST(ceil(len(b) / 2) AS BIGINT)] AS usual_input_bytes,
       duration_ms / nullif(list_sort(d)[CAST(ceil(len(d) / 2) AS BIGINT)], 0) AS slowdown
FROM w
"""

CORE_HOURS_BY_USER_SQL = f"""
WITH e AS ({_EVENTS}),
a AS (SELECT application_id, coalesce(min(e->>'User') FILTER (e->>'Event' = '{APPLICATION_START}'), '') AS user,
             max(greatest(CAST(e->>'Timestamp' AS BIGINT), CAST(e->>'$."Task Info"."Finish Time"' AS BIGINT))) AS until
      FROM e GROUP BY 1),
x AS (SELECT application_id, e->>'Executor ID' AS id, min(CAST(e->>'Timestamp' AS BIGINT)) AS since,
             max(CAST(e->>'$."Executor Info"."Total Cores"' AS BIGINT)) AS cores
      FROM e WHERE e->>'Event' = '{EXECUTOR_ADDED}' GROUP BY 1, 2),
m AS (SELECT first, epoch_ms(first) AS begins, epoch_ms(first + INTERVAL 1 MONTH) AS ends
      FROM (SELECT unnest(generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2035-01-01', INTERVAL 1 MONTH)) AS first)),
u AS (SELECT first, a.user, cores * (least(until, ends) - greatest(since, begins)) AS reserved, 0 AS worked
      FROM x JOIN a USING (application_id) JOIN m ON since < ends AND until > begins AND since < until
      UNION ALL
      SELECT first, a.user, 0, coalesce(run_ms, 0) FROM ({EVENT_LOG_INGEST_SQL}) t JOIN a USING (application_id)
      JOIN m ON finish_ms >= begins AND finish_ms < ends)
SELECT strftime(first, '%Y-%m') AS month, user, CAST(sum(reserved) AS DOUBLE) / 3600000 AS reserved_core_hours,
       CAST(sum(worked) AS DOUBLE) / 3600000 AS worked_core_hours
FROM u GROUP BY 1, 2
"""
