"""SQL fragments shared by the DuckDB statements that check the Spark queries.

Each analysis module keeps the SQL that states what its query returns next to
the query's code; these fragments spell the common parsing rules once, in
DuckDB's dialect, over views named after the tables.
"""

# Wall-clock time at the start of a line (year 2000 + yy), NULL when untimed or
# impossible; DuckDB rejects month 13, day 45, hour 24 and second 60 itself.
LOG_TIME = (
    "(CASE WHEN regexp_matches(value, '^[0-9]{2}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime('20' || substr(value, 1, 17), '%Y/%m/%d %H:%M:%S')::TIMESTAMP END)"
)

LEVEL = "regexp_extract(value, '(INFO|WARN|ERROR|DEBUG)', 1)"

APPLICATION_ID = "regexp_extract(file_path, 'application_([0-9]+)_([0-9]+)', 0)"
CLUSTER_ID = "regexp_extract(file_path, 'application_([0-9]+)_([0-9]+)', 1)"
APP_NUMBER = "regexp_extract(file_path, 'application_([0-9]+)_([0-9]+)', 2)"

TIMELINE = f"""
SELECT {CLUSTER_ID} AS cluster_id, {APPLICATION_ID} AS application_id, {APP_NUMBER} AS app_number,
       min({LOG_TIME}) AS start_time, max({LOG_TIME}) AS end_time
FROM container_log_lines
WHERE {LOG_TIME} IS NOT NULL
GROUP BY 1, 2, 3
"""
