"""Line parsing as a table: timestamp text and time, level, component, message.

One projection over the line table; nothing is dropped and nothing shuffles.
The filters keep levelled or timed lines and compose with any analysis.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import logs
from loglens.operators import oracle_sql as q


def parse_log_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """``file_path, line_no, ts_text, log_time, log_level, component, message`` per line.

    ``message`` is the line unchanged (trailing carriage returns included).
    With ``strict``, a line whose timestamp text is not a real time raises.
    """
    ts = logs.timestamp_text("value")
    return lines.select(
        "file_path",
        "line_no",
        ts.alias("ts_text"),
        logs.parse_log_time(ts, strict=strict).alias("log_time"),
        logs.log_level("value").alias("log_level"),
        logs.component("value").alias("component"),
        F.col("value").alias("message"),
    )


def filter_has_level(parsed: DataFrame) -> DataFrame:
    """Lines with a level word."""
    return parsed.where(F.col("log_level") != "")


def filter_has_timestamp(parsed: DataFrame) -> DataFrame:
    """Lines that begin with timestamp text (valid or not)."""
    return parsed.where(F.col("ts_text") != "")


PARSE_LOG_LINES_SQL = f"""
SELECT file_path, line_no,
       CASE WHEN regexp_matches(value, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            THEN substr(value, 1, 17) ELSE '' END AS ts_text,
       {q.LOG_TIME} AS log_time, {q.LEVEL} AS log_level,
       regexp_extract(value, '(INFO|WARN|ERROR|DEBUG)\\s+([^:]+):', 2) AS component, value AS message
FROM container_log_lines
"""

_TS_TEXT = (
    "CASE WHEN regexp_matches(value, '^[0-9]{2}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN substr(value, 1, 17) ELSE '' END"
)

EXTRACT_LEVEL_SQL = f"SELECT file_path, line_no, {q.LEVEL} AS log_level FROM container_log_lines"

EXTRACT_TIMESTAMP_SQL = f"SELECT file_path, line_no, {_TS_TEXT} AS ts_text FROM container_log_lines"

PARSE_TIMESTAMP_SQL = f"""
SELECT file_path, line_no, {_TS_TEXT} AS ts_text, {q.LOG_TIME} AS log_time FROM container_log_lines
"""

EXTRACT_COMPONENT_SQL = """
SELECT file_path, line_no, regexp_extract(value, '(INFO|WARN|ERROR|DEBUG)\\s+([^:]+):', 2) AS component
FROM container_log_lines
"""

EXTRACT_APPLICATION_IDS_SQL = f"""
SELECT file_path, {q.APPLICATION_ID} AS application_id, {q.CLUSTER_ID} AS cluster_id, {q.APP_NUMBER} AS app_number
FROM (SELECT DISTINCT file_path FROM container_log_lines)
"""

EXTRACT_CONTAINER_ID_SQL = """
SELECT file_path, regexp_extract(file_path, 'container_([0-9]+)_([0-9]+)_([0-9]+)_([0-9]+)', 0) AS container_id
FROM (SELECT DISTINCT file_path FROM container_log_lines)
"""

PROJECT_COLUMNS_SQL = f"SELECT value AS log_entry, {q.LEVEL} AS log_level FROM container_log_lines"

FILTER_HAS_LEVEL_SQL = f"SELECT * FROM ({PARSE_LOG_LINES_SQL}) WHERE log_level <> ''"

FILTER_HAS_TIMESTAMP_SQL = f"SELECT * FROM ({PARSE_LOG_LINES_SQL}) WHERE ts_text <> ''"

SEARCH_LOGS_SQL = """
SELECT file_path, line_no, value FROM container_log_lines WHERE regexp_matches(value, 'ERROR|Exception')
"""
