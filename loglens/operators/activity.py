"""Activity over time and per file: hourly series, error rates and spikes,
clock skew, idle gaps, and message templates.

Per-line work is limited to the regular expressions a question needs.  Where
a result is keyed by application or cluster, lines are first aggregated per
``file_path`` (whose rows are stored together, so map-side partial
aggregation collapses them) and the path is parsed once per file afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions import logs
from loglens.functions.time import seconds_between
from loglens.operators import chunks
from loglens.operators import oracle_sql as q
from loglens.operators.ranking import global_rank
from loglens.session import ensure_checkpoint_dir


def _hour_text() -> Column:
    """``yy/MM/dd HH`` of a timed line; NULL or '' without a possible minute and second.

    Lines are counted by this text and only the few hours of a file are read
    as times.
    """
    text = logs.timestamp_text("value")
    possible = (F.substring(text, 13, 2) < "60") & (F.substring(text, 16, 2) < "60")
    return F.when(possible, F.substring(text, 1, 11))


def hourly_level_counts(lines: DataFrame) -> DataFrame:
    """``cluster_id, hour_start, log_level, lines`` over timed lines."""
    per_file = (
        lines.select(
            "file_path",
            _hour_text().alias("hour_text"),
            logs.log_level("value").alias("log_level"),
        )
        .groupBy("file_path", "hour_text", "log_level")
        .agg(F.count(F.lit(1)).alias("n"))
        # Untimed lines form groups without an hour.  The count in the filter keeps it
        # after the aggregate; before it, every line would be parsed several times.
        .withColumn("hour_start", logs.parse_log_time(F.concat("hour_text", F.lit(":00:00"))))
        .where(F.when(F.col("n") >= 0, F.col("hour_start")).isNotNull())
    )
    return (
        per_file.select(logs.cluster_id().alias("cluster_id"), "hour_start", "log_level", "n")
        .groupBy("cluster_id", "hour_start", "log_level")
        .agg(F.sum("n").cast("bigint").alias("lines"))
    )


def error_rate_by_application(lines: DataFrame) -> DataFrame:
    """``rank, application_id, lines, error_lines, warn_lines, error_rate``."""
    level = logs.log_level("value")
    per_file = lines.select("file_path", level.alias("lvl")).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("lvl") == "ERROR").alias("e"),
        F.count_if(F.col("lvl") == "WARN").alias("w"),
    )
    per_app = (
        per_file.select(logs.application_id().alias("application_id"), "n", "e", "w")
        .groupBy("application_id")
        .agg(
            F.sum("n").cast("bigint").alias("lines"),
            F.sum("e").cast("bigint").alias("error_lines"),
            F.sum("w").cast("bigint").alias("warn_lines"),
        )
        .withColumn("error_rate", F.col("error_lines").cast("double") / F.col("lines").cast("double"))
    )
    ranked = global_rank(
        per_app,
        [F.col("error_rate").desc(), F.col("lines").desc(), F.col("application_id").asc()],
    )
    return ranked.select("rank", "application_id", "lines", "error_lines", "warn_lines", "error_rate")


def error_spike_hours(lines: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Hours in which a cluster's ERROR lines exceed its hourly mean + ``sigmas`` sd.

    Every hour between a cluster's first and last timed line counts, hours
    without errors as 0; the hour grid per cluster is bounded by its time span.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    per_file = (
        lines.select(
            "file_path",
            _hour_text().alias("hour_text"),
            (logs.log_level("value") == "ERROR").alias("is_error"),
        )
        .groupBy("file_path", "hour_text")
        .agg(F.count_if("is_error").alias("e"))
        .withColumn("hour_start", logs.parse_log_time(F.concat("hour_text", F.lit(":00:00"))))
        .where(F.when(F.col("e") >= 0, F.col("hour_start")).isNotNull())
    )
    hourly = (
        per_file.select(logs.cluster_id().alias("cluster_id"), "hour_start", "e")
        .groupBy("cluster_id", "hour_start")
        .agg(F.sum("e").cast("bigint").alias("error_lines"))
        .checkpoint()  # one row per cluster and hour, used twice below
    )
    span = hourly.groupBy("cluster_id").agg(
        F.min("hour_start").alias("h0"), F.max("hour_start").alias("h1")
    )
    grid = span.select(
        "cluster_id",
        F.explode(F.sequence("h0", "h1", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"),
    )
    filled = grid.join(hourly, ["cluster_id", "hour_start"], "left").withColumn(
        "error_lines", F.coalesce("error_lines", F.lit(0)).cast("bigint")
    )
    stats = filled.groupBy("cluster_id").agg(
        F.avg("error_lines").alias("mean"), F.stddev_pop("error_lines").alias("sd")
    )
    return (
        filled.where(F.col("error_lines") > 0)
        .join(stats, "cluster_id")
        .where((F.col("sd") > 0) & (F.col("error_lines") > F.col("mean") + F.lit(sigmas) * F.col("sd")))
        .select("cluster_id", "hour_start", "error_lines", "mean", "sd")
    )


def out_of_order_lines(lines: DataFrame, chunk_lines: int = chunks.CHUNK_LINES) -> DataFrame:
    """Timed lines earlier than some earlier-numbered timed line of their file.

    The running maximum is computed per chunk of lines with a carry-in from
    the file's earlier chunks, so a very large file is spread over tasks.
    """
    timed = (
        lines.select("file_path", "line_no", logs.log_time("value").alias("log_time"))
        .where(F.col("log_time").isNotNull())
    )
    positioned = chunks.distinct_positions_by_chunk(timed, chunk_lines, chunks.tasks_for(lines))
    return (
        chunks.running_max_by_file(positioned, "log_time", "prior_max_time", include_current=False)
        .where(F.col("log_time") < F.col("prior_max_time"))
        .select(
            "file_path",
            "line_no",
            "log_time",
            "prior_max_time",
            seconds_between("log_time", "prior_max_time").alias("lag_sec"),
        )
    )


def application_idle_gaps(lines: DataFrame) -> DataFrame:
    """Per application: the longest silence between consecutive distinct times.

    Distinct times are bucketed by (application, day): gaps inside a bucket
    come from a window over that bucket, and gaps across buckets from the
    bucket bounds, so a long-running application never sits in one task.
    """
    per_file = (
        lines.select("file_path", logs.log_time("value").alias("t"))
        .distinct()
        .where(F.col("t").isNotNull())
    )
    times = (
        per_file.select(logs.application_id().alias("application_id"), "t")
        .distinct()
        .withColumn("bucket", F.to_date("t"))
    )
    inner_w = Window.partitionBy("application_id", "bucket").orderBy("t")
    inner = (
        times.withColumn("prev", F.lag("t").over(inner_w))
        .where(F.col("prev").isNotNull())
        .select("application_id", F.col("prev").alias("gap_start"), seconds_between("prev", "t").alias("gap"))
    )
    buckets = times.groupBy("application_id", "bucket").agg(
        F.min("t").alias("lo"), F.max("t").alias("hi"), F.count(F.lit(1)).alias("n")
    )
    outer_w = Window.partitionBy("application_id").orderBy("bucket")
    across = (
        buckets.withColumn("prev_hi", F.lag("hi").over(outer_w))
        .where(F.col("prev_hi").isNotNull())
        .select("application_id", F.col("prev_hi").alias("gap_start"), seconds_between("prev_hi", "lo").alias("gap"))
    )
    gaps = inner.unionByName(across).groupBy("application_id").agg(
        F.min_by(F.struct("gap", "gap_start"), F.struct((-F.col("gap")).alias("g"), F.col("gap_start"))).alias("best")
    )
    counts = buckets.groupBy("application_id").agg(F.sum("n").cast("bigint").alias("distinct_seconds"))
    return counts.join(gaps, "application_id").select(
        "application_id",
        "distinct_seconds",
        F.col("best.gap").cast("bigint").alias("longest_gap_sec"),
        F.col("best.gap_start").alias("gap_start"),
    )


def log_template_counts(lines: DataFrame) -> DataFrame:
    """``template, lines, files, first_file``: lines grouped by digit-masked template.

    Counting per (template, file) first turns the distinct-file count into a
    plain count and keeps each task's partial state small.
    """
    per_file = (
        lines.select(logs.message_template("value").alias("template"), "file_path")
        .groupBy("template", "file_path")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_file.groupBy("template").agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("files"),
        F.min("file_path").alias("first_file"),
    )


def top_templates(lines: DataFrame, k: int = 20) -> DataFrame:
    """``template, approx_lines``: the ``k`` most frequent templates.

    Counting uses hash aggregation with map-side combining, which spills to
    disk instead of growing without bound, and the final top-k keeps only
    ``k`` rows per task; the counts are exact, which is within any error bound.
    """
    counts = (
        lines.select(logs.message_template("value").alias("template"))
        .groupBy("template")
        .agg(F.count(F.lit(1)).alias("approx_lines"))
    )
    return counts.orderBy(F.col("approx_lines").desc(), F.col("template").asc()).limit(k)


_TEMPLATE = (
    "regexp_replace(trim(CASE WHEN suffix(value, chr(13)) THEN value[1:length(value) - 1] ELSE value END, "
    "' ' || chr(9)), '[0-9]+', '#', 'g')"
)

HOURLY_LEVEL_COUNTS_SQL = f"""
SELECT {q.CLUSTER_ID} AS cluster_id, date_trunc('hour', {q.LOG_TIME}) AS hour_start, {q.LEVEL} AS log_level,
       count(*) AS lines
FROM container_log_lines WHERE {q.LOG_TIME} IS NOT NULL GROUP BY 1, 2, 3
"""

ERROR_RATE_BY_APPLICATION_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY error_rate DESC, lines DESC, application_id) AS INTEGER) AS rank, *
FROM (SELECT {q.APPLICATION_ID} AS application_id, count(*) AS lines,
             count(*) FILTER (WHERE {q.LEVEL} = 'ERROR') AS error_lines,
             count(*) FILTER (WHERE {q.LEVEL} = 'WARN') AS warn_lines,
             (count(*) FILTER (WHERE {q.LEVEL} = 'ERROR'))::DOUBLE / count(*) AS error_rate
      FROM container_log_lines GROUP BY 1)
"""

ERROR_SPIKE_HOURS_SQL = f"""
WITH h AS (SELECT {q.CLUSTER_ID} AS cluster_id, date_trunc('hour', {q.LOG_TIME}) AS hour_start,
                  count(*) FILTER (WHERE {q.LEVEL} = 'ERROR') AS e
           FROM container_log_lines WHERE {q.LOG_TIME} IS NOT NULL GROUP BY 1, 2),
g AS (SELECT cluster_id, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
      FROM h GROUP BY 1),
f AS (SELECT g.cluster_id, g.hour_start, coalesce(h.e, 0) AS error_lines FROM g LEFT JOIN h USING (cluster_id, hour_start)),
s AS (SELECT cluster_id, avg(error_lines) AS mean, stddev_pop(error_lines) AS sd FROM f GROUP BY 1)
SELECT f.cluster_id, f.hour_start, f.error_lines, s.mean, s.sd FROM f JOIN s USING (cluster_id)
WHERE s.sd > 0 AND f.error_lines > s.mean + 3 * s.sd
"""

OUT_OF_ORDER_LINES_SQL = f"""
WITH t AS (SELECT DISTINCT ON (file_path, line_no) file_path, line_no, {q.LOG_TIME} AS log_time
           FROM container_log_lines WHERE {q.LOG_TIME} IS NOT NULL),
m AS (SELECT *, max(log_time) OVER (PARTITION BY file_path ORDER BY line_no
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_time FROM t)
SELECT file_path, line_no, log_time, prior_max_time, date_diff('second', log_time, prior_max_time) AS lag_sec
FROM m WHERE log_time < prior_max_time
"""

APPLICATION_IDLE_GAPS_SQL = f"""
WITH t AS (SELECT DISTINCT {q.APPLICATION_ID} AS application_id, {q.LOG_TIME} AS t
           FROM container_log_lines WHERE {q.LOG_TIME} IS NOT NULL),
g AS (SELECT application_id, lag(t) OVER (PARTITION BY application_id ORDER BY t) AS gap_start,
             date_diff('second', lag(t) OVER (PARTITION BY application_id ORDER BY t), t) AS gap FROM t)
SELECT application_id, (SELECT count(*) FROM t t2 WHERE t2.application_id = g.application_id) AS distinct_seconds,
       max(gap) AS longest_gap_sec, arg_min(gap_start, struct_pack(a := -gap, b := gap_start)) AS gap_start
FROM g WHERE gap_start IS NOT NULL GROUP BY application_id
"""

LOG_TEMPLATE_COUNTS_SQL = f"""
SELECT {_TEMPLATE} AS template, count(*) AS lines, count(DISTINCT file_path) AS files, min(file_path) AS first_file
FROM container_log_lines GROUP BY 1
"""
