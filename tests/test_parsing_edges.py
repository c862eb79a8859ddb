"""Hand-written edge lines: levels, timestamps, components and strict mode."""

from __future__ import annotations

import datetime as dt

import pytest

from loglens.operators import parsing

# Made-up log lines for the test, each exercising one parsing rule.
CASES = [
    ("24/01/02 03:04:05 INFO a.B: ok", "INFO", dt.datetime(2024, 1, 2, 3, 4, 5), "a.B"),
    ("24/01/02 03:04:05 WARNING a.B: slow", "WARN", dt.datetime(2024, 1, 2, 3, 4, 5), ""),
    ("24/01/02 03:04:05 INFO a.B: saw ERROR", "INFO", dt.datetime(2024, 1, 2, 3, 4, 5), "a.B"),
    ("24/01/02 03:04:05 FATAL a.B: down", "", dt.datetime(2024, 1, 2, 3, 4, 5), ""),
    ("Caused by: ERROR reading", "ERROR", None, ""),
    ("x 24/01/02 03:04:05 info a.B: lower", "", None, ""),
    ("24/13/45 03:04:05 INFO a.B: bad date", "INFO", None, "a.B"),
    ("99/12/31 23:59:59 DEBUG a.B: century", "DEBUG", dt.datetime(2099, 12, 31, 23, 59, 59), "a.B"),
    ("24/03/10 02:30:00 WARN a.B: clock gap", "WARN", dt.datetime(2024, 3, 10, 2, 30, 0), "a.B"),
    ("24/01/02 03:04:60 INFO a.B: leap", "INFO", None, "a.B"),
    ("24/02/30 10:00:00 INFO a.B: no such day", "INFO", None, "a.B"),
    ("", "", None, ""),
    ("   \t", "", None, ""),
    ("24/01/02 03:04:05 INFO a.B: crlf\r", "INFO", dt.datetime(2024, 1, 2, 3, 4, 5), "a.B"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame(
        [("f.log", i + 1, v) for i, (v, *_rest) in enumerate(CASES)], "file_path string, line_no int, value string"
    )
    return {r.line_no: r for r in parsing.parse_log_lines(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_edge_line(parsed, i):
    value, level, time, component = CASES[i]
    r = parsed[i + 1]
    assert (r.log_level, r.log_time, r.component, r.message) == (level, time, component, value)


def test_strict_mode_raises_on_impossible_date(spark):
    df = spark.createDataFrame([("f.log", 1, "24/13/45 03:04:05 INFO a.B: bad")], "file_path string, line_no int, value string")
    with pytest.raises(Exception):
        parsing.parse_log_lines(df, strict=True).collect()
