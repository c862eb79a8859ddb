"""What went wrong in each application: its end, its first error, and what it lost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import logs, patterns
from loglens.operators import oracle_sql as q
from loglens.operators.entries import MULTILINE_ENTRY_ASSEMBLY_SQL
from loglens.operators.events import _FC, _LT, _dedup, APPLICATION_OUTCOMES_SQL, FAILED_CONTAINER, LOST_TASK, _group, event_lines

_SPACE = " \t\r\n"


def first_errors(lines: DataFrame) -> DataFrame:
    """``application_id, error_time, error_file, error_line_no, exception_class`` of each application's earliest ERROR entry.

    The line that reports an application's final status is no error of its
    own.  The class stands on the line after the error, up to a colon; it is
    empty if the next line begins an entry itself.
    """
    timed = F.col("value").rlike(patterns.TIMESTAMP_HEAD)
    error = timed & (logs.log_level(F.col("value")) == "ERROR") & ~F.contains("value", F.lit("Final app status: "))
    first = (
        lines.where(error).select(logs.application_id().alias("application_id"), F.struct(
            logs.log_time("value").alias("time"), F.col("file_path").alias("file"), F.col("line_no").alias("line")).alias("error"))
        .where("error.time IS NOT NULL").groupBy("application_id").agg(F.min("error").alias("error"))
    )
    # Only the class of a line meets the errors, not its text.
    named = F.when(timed, "").otherwise(F.btrim(F.substring_index("value", ":", 1), F.lit(_SPACE)))
    after = (
        lines.select("file_path", "line_no", named.alias("name"))
        .join(first.select(F.col("error.file").alias("file_path"), F.col("error.line").alias("head")), "file_path")
        .where("line_no > head").groupBy("file_path").agg(F.min_by("name", "line_no").alias("name"))
    )
    return first.join(after, F.col("error.file") == F.col("file_path"), "left").select(
        "application_id", F.col("error.time").alias("error_time"), F.col("error.file").alias("error_file"),
        F.col("error.line").alias("error_line_no"), F.coalesce("name", F.lit("")).alias("exception_class"),
    )


def application_error_triage(lines: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row for each application that failed or logged an error, with its lost tasks and failed containers."""
    application = logs.application_id().alias("application_id")
    lost = event_lines(lines, "Lost task", LOST_TASK).groupBy(application).agg(F.count("*").alias("lost"))
    containers = event_lines(lines, "Container marked as failed", FAILED_CONTAINER).groupBy(application).agg(
        F.count_distinct(_group(FAILED_CONTAINER, 1, None)).alias("gone")
    )
    found = outcomes.select("application_id", "final_status", "exit_code", "failed")
    for part in (first_errors(lines), lost, containers):
        found = found.join(part, "application_id", "left")
    return found.where("failed OR error_time IS NOT NULL").select(
        "application_id", "final_status", "exit_code", "error_time", "error_file", "error_line_no", "exception_class",
        F.coalesce("lost", F.lit(0)).alias("lost_tasks"), F.coalesce("gone", F.lit(0)).alias("failed_containers"),
    )


APPLICATION_ERROR_TRIAGE_SQL = f"""
WITH e AS (SELECT *, {q.APPLICATION_ID} AS application_id, string_split(entry_text, chr(10)) AS parts
           FROM ({MULTILINE_ENTRY_ASSEMBLY_SQL}) WHERE log_level = 'ERROR' AND log_time IS NOT NULL),
f AS (SELECT DISTINCT ON (application_id) application_id, log_time, file_path, head_line_no,
             CASE WHEN n_lines < 2 THEN '' ELSE trim(split_part(parts[2], ':', 1), ' ' || chr(9) || chr(13) || chr(10)) END AS class
      FROM e WHERE NOT contains(parts[1], 'Final app status: ') ORDER BY application_id, log_time, file_path, head_line_no),
l AS (SELECT {q.APPLICATION_ID} AS application_id, count(*) AS n FROM {_dedup('Lost task', _LT)} GROUP BY 1),
c AS (SELECT {q.APPLICATION_ID} AS application_id, count(DISTINCT regexp_extract(value, '{_FC}', 1)) AS n
      FROM {_dedup('Container marked as failed', _FC)} GROUP BY 1)
SELECT o.application_id, final_status, exit_code, log_time AS error_time, file_path AS error_file, head_line_no AS error_line_no,
       class AS exception_class, coalesce(l.n, 0) AS lost_tasks, coalesce(c.n, 0) AS failed_containers
FROM ({APPLICATION_OUTCOMES_SQL}) o LEFT JOIN f USING (application_id) LEFT JOIN l USING (application_id) LEFT JOIN c USING (application_id)
WHERE failed OR log_time IS NOT NULL
"""
