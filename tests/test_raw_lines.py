"""Line numbers of raw files, and their ingestion from the command line. The log lines are made up for the test."""

from __future__ import annotations

import random

import pytest

from loglens import __main__ as cli
from loglens.plans.incremental import LineStore
from loglens.sources.raw_lines import numbered_lines


@pytest.fixture
def folder(tmp_path):
    rng = random.Random(2)
    files = {
        "application_1_0001/container_1_0001_01_000001.log": [f"23/01/01 00:00:{i % 60:02} INFO a.B: line {i}" + "x" * rng.randrange(90) for i in range(4000)],
        "application_1_0001/with space+plus %20 ü.log": ["one\r", "", " ", "é", ""],
        "empty.log": [],
        "blank.log": [""],
    }
    for name, lines in files.items():
        path = tmp_path / "raw logs" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    (tmp_path / "raw logs" / "open.log").write_bytes(b"a\nno newline")
    files["open.log"] = ["a", "no newline"]
    return str(tmp_path / "raw logs"), {(f, i, v) for f, lines in files.items() for i, v in enumerate(lines, 1)}


def test_same_numbers_however_files_are_divided(spark, folder):
    path, expected = folder
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    try:
        for size in ("128m", "20000b", "997b"):
            spark.conf.set(key, size)
            found = [tuple(r) for r in numbered_lines(spark, path).collect()]
            assert len(found) == len(expected) and set(found) == expected, size
    finally:
        spark.conf.set(key, before)


def test_ingest_from_the_command_line_adds_files_once(spark, folder, tmp_path, capsys):
    path, expected = folder
    store = str(tmp_path / "store")
    for said in ("ingested batch", "nothing new"):
        assert cli.main(["ingest", "--logs", path, "--store", store]) == 0
        assert said in capsys.readouterr().out
        found = LineStore(spark, store).table().select("file_path", "line_no", "value").collect()
        assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    (tmp_path / "raw logs" / "late.log").write_text("new\n")
    assert cli.main(["ingest", "--logs", path, "--store", store]) == 0
    assert LineStore(spark, store).table().count() == len(expected) + 1
