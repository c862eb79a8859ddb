"""Sampling stays within its statistical bounds and returns only input rows."""

from __future__ import annotations

import math
import os

import pytest

from loglens.operators import levels
from loglens.sources import tables

from tests.conftest import data_root


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize("seed", [1, 42, 7777])
def test_fraction_within_bounds(spark, sf, seed):
    lines = tables.log_lines(spark, os.path.join(data_root(), sf))
    n = lines.count()
    for f in (0.001, 0.05):
        got = levels.sample_fraction(lines, fraction=f, seed=seed).count()
        assert abs(got - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1, (f, got, n)


def test_fraction_rows_come_from_input(spark, odd_dir):
    lines = tables.log_lines(spark, odd_dir)
    sample = levels.sample_fraction(lines, fraction=0.05, seed=3)
    assert sample.exceptAll(lines).count() == 0


def test_sample_entries_varies_with_seed_and_is_repeatable(spark, sf_dir):
    lines = tables.log_lines(spark, sf_dir)
    a = [tuple(r) for r in levels.sample_entries(lines, n=10, seed=1).collect()]
    b = [tuple(r) for r in levels.sample_entries(lines, n=10, seed=1).collect()]
    c = [tuple(r) for r in levels.sample_entries(lines, n=10, seed=2).collect()]
    assert a == b and a != c and len(a) == 10
    assert all(level for _, level in a)


def test_same_rows_however_the_table_is_divided(spark):
    from pyspark.sql import functions as F

    from loglens.operators import levels

    rows = spark.range(40_000).select(F.concat(F.lit("f"), F.col("id") % 20_000).alias("file_path"), F.lit(1).alias("line_no"), F.lit("x").alias("value"))
    samples = []
    for parts in (1, 4, 16):
        found = levels.sample_fraction(rows.repartition(parts), fraction=0.05, seed=3)
        samples.append(sorted(r.file_path for r in found.collect()))
    assert samples[0] == samples[1] == samples[2] and abs(len(samples[0]) - 2000) < 4 * 44
    # Copies of a row are drawn apart: of 20,000 pairs, some 50 are kept whole and some 1,900 in half.
    assert 20 < len(samples[0]) - len(set(samples[0])) < 90
    assert sorted(r.file_path for r in levels.sample_fraction(rows, 0.05, seed=4).collect()) != samples[0]
