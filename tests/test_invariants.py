"""Laws the analyses obey: totals add up, and partitioning does not change results."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from loglens.operators import activity, distributions, entries, levels, usage
from loglens.sources import tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_counts_add_up(spark, odd_dir):
    lines = tables.log_lines(spark, odd_dir)
    n = lines.count()
    assert sum(r["count"] for r in levels.level_counts_all(lines).collect()) == n
    totals = levels.level_totals(lines).first()
    assert sum(r["count"] for r in levels.level_counts(lines).collect()) == totals.levelled_lines
    assert math.isclose(sum(r.percent for r in levels.level_percentages(lines).collect()), 100.0)
    timeline = usage.application_timeline(lines)
    apps = timeline.count()
    assert sum(r.num_applications for r in usage.cluster_summary(timeline).collect()) == apps
    durations = usage.application_duration(timeline)
    positive = durations.where(F.col("duration_sec") > 0).count()
    assert sum(r["count"] for r in distributions.duration_histogram(durations).collect()) == positive
    assert sum(r.lines for r in activity.log_template_counts(lines).collect()) == n


@pytest.mark.parametrize(
    "analysis",
    [
        levels.level_counts_all,
        levels.component_counts,
        usage.application_timeline,
        activity.error_rate_by_application,
        activity.out_of_order_lines,
        activity.application_idle_gaps,
        entries.assemble_entries,
    ],
    ids=lambda f: f.__name__,
)
def test_partitioning_does_not_change_results(spark, odd_dir, analysis):
    lines = tables.log_lines(spark, odd_dir)
    one = analysis(lines.repartition(1))
    many = analysis(lines.repartition(13, F.rand(seed=5)))
    assert _rows(one) == _rows(many)
