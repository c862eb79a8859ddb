"""Chunked per-file running state equals the whole-file window, across chunk edges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loglens.operators import activity, entries
from loglens.sources import tables

from tests.oracle import assert_same_rows


@pytest.mark.parametrize("size", [1, 7, 50])
def test_out_of_order_with_small_chunks(spark, odd_dir, size):
    df = activity.out_of_order_lines(tables.log_lines(spark, odd_dir), chunk_lines=size)
    assert_same_rows(df, activity.OUT_OF_ORDER_LINES_SQL, odd_dir)


@pytest.mark.parametrize("size", [1, 7, 50])
def test_entries_with_small_chunks(spark, odd_dir, size):
    df = entries.assemble_entries(tables.log_lines(spark, odd_dir), chunk_lines=size)
    assert_same_rows(df, entries.MULTILINE_ENTRY_ASSEMBLY_SQL, odd_dir)
