"""Log analyses agree with their DuckDB statements on real and odd tables."""

from __future__ import annotations

import pytest

from loglens import runs
from loglens.operators import levels, parsing, usage

from tests.oracle import assert_same_rows

CASES = [
    (runs.parse_log_lines, parsing.PARSE_LOG_LINES_SQL),
    (runs.level_counts_all, levels.LEVEL_COUNTS_ALL_SQL),
    (runs.level_totals, levels.LEVEL_TOTALS_SQL),
    (runs.level_percentages, levels.LEVEL_PERCENTAGES_SQL),
    (runs.level_token_counts, levels.LEVEL_TOKEN_COUNTS_SQL),
    (runs.component_counts, levels.COMPONENT_COUNTS_SQL),
    (runs.error_line_search, levels.ERROR_LINE_SEARCH_SQL),
    (runs.python_timing_lines_first20, levels.PYTHON_TIMING_LINES_FIRST20_SQL),
    (runs.application_timeline, usage.APPLICATION_TIMELINE_SQL),
    (runs.cluster_summary, usage.CLUSTER_SUMMARY_SQL),
    (runs.usage_totals, usage.USAGE_TOTALS_SQL),
    (runs.application_duration, usage.APPLICATION_DURATION_SQL),
    (runs.corpus_inventory, usage.CORPUS_INVENTORY_SQL),
    (runs.top_applications_by_files, usage.TOP_APPLICATIONS_BY_FILES_SQL),
    (runs.container_inventory, usage.CONTAINER_INVENTORY_SQL),
    (runs.application_concurrency, usage.APPLICATION_CONCURRENCY_SQL),
    (runs.cluster_daily_usage, usage.CLUSTER_DAILY_USAGE_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_duckdb(spark, request, which, run, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(run(spark, data_dir), sql, data_dir)
