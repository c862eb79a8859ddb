"""Incremental ingestion is exactly-once across runs; timeline merges equal a full rebuild."""

from __future__ import annotations

import tempfile
from glob import glob

import pytest
from pyspark.sql import functions as F

from loglens import runs
from loglens.operators import usage
from loglens.plans import incremental
from loglens.sources import tables

from tests.oracle import assert_same_rows



@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_ingest_runs_equal_one_full_ingest(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(runs.log_ingest_incremental(spark, data_dir), incremental.PARSED_LINES_SQL, data_dir)


def test_ingest_is_idempotent_and_split_invariant(spark, odd_dir):
    lines = tables.log_lines(spark, odd_dir)
    split = incremental.LineStore(spark, tempfile.mkdtemp() + "/a")
    h = F.abs(F.xxhash64("file_path")) % 3
    for part in range(3):
        split.ingest(lines.where(h == part))
    assert split.ingest(lines) is None
    whole = incremental.LineStore(spark, tempfile.mkdtemp() + "/b")
    whole.ingest(lines)
    a, b = split.table(), whole.table()
    assert a.count() == b.count() == lines.select("file_path", "line_no").distinct().count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_uncommitted_batch_is_invisible_and_retried(spark, odd_dir):
    lines = tables.log_lines(spark, odd_dir)
    store = incremental.LineStore(spark, tempfile.mkdtemp() + "/c")
    # A run that wrote its lines but died before recording its files.
    incremental.parse_lines(lines).withColumn("batch_id", F.lit("lost")).write.partitionBy(
        "cluster_id", "application_id", "batch_id"
    ).parquet(store.lines_path)
    assert store.table().count() == 0
    store.ingest(lines)
    assert store.table().count() == lines.select("file_path", "line_no").distinct().count()


def test_quarantine_holds_impossible_dates(spark, odd_dir):
    store = incremental.LineStore(spark, tempfile.mkdtemp() + "/d")
    store.ingest(tables.log_lines(spark, odd_dir))
    bad = store.quarantine().collect()
    assert bad, "the odd table has impossible dates"
    for r in bad:
        assert r.ts_text and r.value.startswith(r.ts_text)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_merge_equals_full_timeline(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(runs.timeline_merge_upsert(spark, data_dir), usage.APPLICATION_TIMELINE_SQL, data_dir)
