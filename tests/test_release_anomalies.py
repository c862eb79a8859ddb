"""Masked host names, and containers with unusual lines. Hosts and log lines are made up for the tests."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from loglens import runs
from loglens.operators import anomalies, release
from loglens.sources import tables


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_all_lines_masked_as_by_hand(spark, request, which):
    data_dir = request.getfixturevalue(which)
    host = re.compile(r"[A-Za-z0-9.-]+\.grid\.invalid", re.I)
    lines = {(r.file_path, r.line_no): r.value for r in tables.log_lines(spark, data_dir).collect()}
    names = sorted({h.lower() for v in lines.values() for h in host.findall(v)})
    number = {name: i for i, name in enumerate(names, 1)}
    expected = {k: host.subn(lambda m: f"host-{number[m.group().lower()]}", v) for k, v in lines.items()}
    found = runs.anonymized_log_release(spark, data_dir).collect()
    assert len(found) == len(expected) and len(names) > 3
    assert {(r.file_path, r.line_no): (r.value, r.masked) for r in found} == expected


def test_several_names_in_any_case(spark):
    values = [
        "B.Example.org:80 to a.example.ORG, then b.example.org\r", "xa.example.orgs", ".example.org", "é-a.example.org—B.EXAMPLE.ORG",
        "a.example.org.example.org", "example.org", "", "x" * 50_000 + " a.example.org",
    ]
    rows = [("f", i, v) for i, v in enumerate(values)]
    lines = spark.createDataFrame(rows + rows[:2], "file_path string, line_no int, value string")
    found = {r.line_no: (r.value, r.masked) for r in release.mask_hosts(lines, "example.org").collect()}
    # Names in byte order: -a, a, a.example.org, b, xa (each with the domain).
    assert found == {
        0: ("host-4:80 to host-2, then host-4\r", 3), 1: ("host-5s", 1), 2: (".example.org", 0), 3: ("éhost-1—host-4", 2),
        4: ("host-3", 1), 5: ("example.org", 0), 6: ("", 0), 7: ("x" * 50_000 + " host-2", 1),
    }


def test_planted_lines_stand_out(spark, sf_dir):
    lines = tables.log_lines(spark, sf_dir).select("file_path", "line_no", "value")
    sizes = lines.where("file_path LIKE '%container_%' AND file_path NOT LIKE '%_000001.log'").groupBy("file_path").count()
    chosen = [r.file_path for r in sizes.where("count > 20").orderBy(F.md5("file_path")).limit(3).collect()]
    planted = [
        (path, 10_000_000 + i, f"23/05/01 10:00:{i % 60:02} INFO util.Gauge: needle {word} drifts by {i}")
        for path in chosen for i in range(12) for word in ["alpha beta gamma delta".split()[i % 4]]
    ]
    found = anomalies.container_anomalies(lines.union(spark.createDataFrame(planted, lines.schema)))
    top = found.where("role = 'executor'").orderBy(F.col("excess").desc()).limit(3).collect()
    assert {r.file_path for r in top} == set(chosen)
    assert all("needle" in r.template for r in top)
    assert found.count() == lines.select("file_path").distinct().count()
