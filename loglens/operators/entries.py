"""Multi-line log entries: a timestamped head line plus the untimed lines after it.

Stack traces and wrapped messages continue the nearest earlier head of the
same file.  Lines are shuffled once by (file, chunk of lines) for the
repeated-delivery de-duplication and the running "latest head so far"
window, with a carry-in from earlier chunks, and then grouped per entry, so
neither a large file nor a large application sits in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import logs, patterns
from loglens.operators import chunks
from loglens.operators import oracle_sql as q


def assemble_entries(
    lines: DataFrame, keep_lines: bool = False, chunk_lines: int = chunks.CHUNK_LINES
) -> DataFrame:
    """``file_path, head_line_no, n_lines, log_time, log_level, entry_text``.

    Lines before a file's first head form one entry headed by the first of
    them; such an entry has no time.  With ``keep_lines`` the entry's lines
    are also returned as an array (``entry_lines``) in line order.
    """
    distinct = chunks.distinct_positions_by_chunk(
        lines.select("file_path", "line_no", "value"), chunk_lines, chunks.tasks_for(lines)
    ).withColumn(
        "is_head", F.col("value").rlike(patterns.TIMESTAMP_HEAD)
    )
    # Lines before a file's first head get no head (NULL) and so form one group
    # per file, whose first line is its head; no whole-file window is needed.
    tagged = chunks.running_max_by_file(
        distinct.withColumn("_head_line", F.when(F.col("is_head"), F.col("line_no"))), "_head_line", "_head"
    )
    grouped = tagged.groupBy("file_path", "_head").agg(
        F.coalesce(F.col("_head"), F.min("line_no")).alias("head_line_no"),
        F.count(F.lit(1)).cast("int").alias("n_lines"),
        F.array_sort(F.collect_list(F.struct("line_no", "value"))).alias("_parts"),
        F.max(F.col("_head").isNotNull()).alias("_headed"),
    )
    head_value = F.col("_parts")[0]["value"]
    text_lines = F.transform("_parts", lambda p: p["value"])
    out = grouped.select(
        "file_path",
        "head_line_no",
        "n_lines",
        F.when(F.col("_headed"), logs.log_time(head_value)).alias("log_time"),
        logs.log_level(head_value).alias("log_level"),
        F.array_join(text_lines, "\n").alias("entry_text"),
        *([text_lines.alias("entry_lines")] if keep_lines else []),
    )
    return out


def exception_class_counts(entries: DataFrame) -> DataFrame:
    """Per cluster and exception class (from the first continuation line): ERROR entries and applications.

    ``entries`` must come from ``assemble_entries(..., keep_lines=True)``.
    """
    second = F.btrim(F.col("entry_lines")[1], F.lit(" \t\r\n"))
    before_colon = F.btrim(F.substring_index(F.col("entry_lines")[1], ":", 1), F.lit(" \t\r\n"))
    cls = F.when(F.col("n_lines") < 2, F.lit("")).when(
        F.instr(F.col("entry_lines")[1], ":") > 0, before_colon
    ).otherwise(second)
    return (
        entries.where(F.col("log_level") == "ERROR")
        .select(
            logs.cluster_id().alias("cluster_id"),
            logs.application_id().alias("application_id"),
            cls.alias("exception_class"),
        )
        .groupBy("cluster_id", "exception_class")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.count_distinct("application_id").alias("applications"),
        )
    )


_HEAD = "regexp_matches(value, '^[0-9]{2}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')"

MULTILINE_ENTRY_ASSEMBLY_SQL = f"""
WITH d AS (SELECT DISTINCT ON (file_path, line_no) file_path, line_no, value, {_HEAD} AS is_head
           FROM container_log_lines),
t AS (SELECT *, coalesce(max(CASE WHEN is_head THEN line_no END) OVER (PARTITION BY file_path ORDER BY line_no
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                         min(line_no) OVER (PARTITION BY file_path)) AS head_line_no FROM d),
e AS (SELECT file_path, head_line_no, CAST(count(*) AS INTEGER) AS n_lines,
             string_agg(value, chr(10) ORDER BY line_no) AS entry_text,
             max(CASE WHEN line_no = head_line_no THEN value END) AS value,
             bool_or(line_no = head_line_no AND is_head) AS headed
      FROM t GROUP BY 1, 2)
SELECT file_path, head_line_no, n_lines, CASE WHEN headed THEN {q.LOG_TIME} END AS log_time,
       {q.LEVEL} AS log_level, entry_text
FROM e
"""

EXCEPTION_CLASS_COUNTS_SQL = f"""
WITH e AS ({MULTILINE_ENTRY_ASSEMBLY_SQL}),
x AS (SELECT file_path, n_lines, string_split(entry_text, chr(10)) AS parts FROM e WHERE log_level = 'ERROR')
SELECT {q.CLUSTER_ID} AS cluster_id,
       CASE WHEN n_lines < 2 THEN ''
            WHEN contains(parts[2], ':') THEN trim(split_part(parts[2], ':', 1), ' ' || chr(9) || chr(13) || chr(10))
            ELSE trim(parts[2], ' ' || chr(9) || chr(13) || chr(10)) END AS exception_class,
       count(*) AS entries, count(DISTINCT {q.APPLICATION_ID}) AS applications
FROM x GROUP BY 1, 2
"""
