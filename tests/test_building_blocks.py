"""Building blocks of the analyses (extractors, filters, daily pieces, sinks) agree with DuckDB."""

from __future__ import annotations

import pytest

from loglens import runs
from loglens.operators import daily, levels, parsing, usage

from tests.oracle import assert_same_rows

CASES = [
    (runs.extract_level, parsing.EXTRACT_LEVEL_SQL),
    (runs.extract_timestamp, parsing.EXTRACT_TIMESTAMP_SQL),
    (runs.parse_timestamp, parsing.PARSE_TIMESTAMP_SQL),
    (runs.extract_component, parsing.EXTRACT_COMPONENT_SQL),
    (runs.extract_application_ids, parsing.EXTRACT_APPLICATION_IDS_SQL),
    (runs.extract_container_id, parsing.EXTRACT_CONTAINER_ID_SQL),
    (runs.project_columns, parsing.PROJECT_COLUMNS_SQL),
    (runs.filter_has_level, parsing.FILTER_HAS_LEVEL_SQL),
    (runs.filter_has_timestamp, parsing.FILTER_HAS_TIMESTAMP_SQL),
    (runs.search_logs, parsing.SEARCH_LOGS_SQL),
    (runs.level_counts, levels.LEVEL_COUNTS_SQL),
    (runs.filter_positive_duration, usage.POSITIVE_DURATIONS_SQL),
    (runs.scan_parquet_files, daily.SCAN_PARQUET_FILES_SQL),
    (runs.filter_year, daily.FILTER_YEAR_SQL),
    (runs.date_parts, daily.DATE_PARTS_SQL),
    (runs.row_counts, daily.TRIP_ROW_COUNTS_SQL),
    (runs.daily_basic_metrics, daily.DAILY_BASIC_METRICS_SQL),
    (runs.daily_ceil_mean, daily.DAILY_CEIL_MEAN_SQL),
    (runs.sort_descending, daily.DAILY_TRIP_METRICS_EXACT_SQL),
    (runs.top_k_days, daily.TOP_K_DAYS_SQL),
    (runs.sink_csv, daily.DAILY_TRIP_METRICS_EXACT_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_duckdb(spark, request, which, run, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(run(spark, data_dir), sql, data_dir)


def test_sort_descending_is_ordered(spark, sf_dir):
    keys = [(r.dt_year, r.dt_month, r.dt_day) for r in runs.sort_descending(spark, sf_dir).collect()]
    assert keys == sorted(keys, reverse=True)


def test_sink_text_round_trip(spark, sf_dir):
    written = [r.line for r in runs.sink_text(spark, sf_dir).collect()]
    expected = [r.line for r in runs.level_report(spark, sf_dir).orderBy("line_no").collect()]
    assert written == expected


def test_table_preview_is_first_rows(spark, sf_dir):
    rows = runs.table_preview(spark, sf_dir).collect()
    assert len(rows) == 5
    everything = runs.scan_parquet_files(spark, sf_dir)
    assert rows == everything.orderBy(*everything.columns).limit(5).collect()
