"""Activity, entry and graph analyses agree with DuckDB or with a brute force."""

from __future__ import annotations

import pytest

from loglens import runs
from loglens.operators import activity, entries

from tests.oracle import assert_same_rows, duck

CASES = [
    (runs.hourly_level_counts, activity.HOURLY_LEVEL_COUNTS_SQL),
    (runs.error_rate_by_application, activity.ERROR_RATE_BY_APPLICATION_SQL),
    (runs.error_spike_hours, activity.ERROR_SPIKE_HOURS_SQL),
    (runs.out_of_order_lines, activity.OUT_OF_ORDER_LINES_SQL),
    (runs.application_idle_gaps, activity.APPLICATION_IDLE_GAPS_SQL),
    (runs.log_template_counts, activity.LOG_TEMPLATE_COUNTS_SQL),
    (runs.multiline_entry_assembly, entries.MULTILINE_ENTRY_ASSEMBLY_SQL),
    (runs.exception_class_counts, entries.EXCEPTION_CLASS_COUNTS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_duckdb(spark, request, which, run, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(run(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_top_templates_are_the_most_frequent(spark, request, which):
    data_dir = request.getfixturevalue(which)
    exact = duck(data_dir).execute(
        f"SELECT template, lines FROM ({activity.LOG_TEMPLATE_COUNTS_SQL}) ORDER BY lines DESC, template"
    ).fetchall()
    n = sum(c for _, c in exact)
    counts = dict(exact)
    got = runs.approx_top_templates(spark, data_dir).collect()
    assert len(got) == min(20, len(exact))
    twentieth = exact[min(20, len(exact)) - 1][1]
    returned = {r.template for r in got}
    for t, c in exact:
        if c > n / 20:
            assert t in returned
    for r in got:
        assert abs(r.approx_lines - counts[r.template]) <= 0.001 * n
        assert counts[r.template] >= twentieth - 0.002 * n


def _components_brute_force(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for app, host in pairs:
        a, h = find(("a", app)), find(("h", host))
        if a != h:
            parent[a] = h
    groups = {}
    for app, host in pairs:
        groups.setdefault(find(("a", app)), (set(), set()))
        groups[find(("a", app))][0].add(app)
        groups[find(("a", app))][1].add(host)
    out = {}
    for apps, hosts in groups.values():
        for app in apps:
            out[app] = (min(apps), len(apps), len(hosts))
    return out


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_components_match_union_find(spark, request, which):
    from loglens.operators.graph import application_host_edges
    from loglens.sources import tables

    data_dir = request.getfixturevalue(which)
    pairs = [(r.application_id, r.host) for r in application_host_edges(tables.log_lines(spark, data_dir)).collect()]
    expected = _components_brute_force(pairs)
    got = {r.application_id: (r.component, r.component_apps, r.component_hosts)
           for r in runs.host_application_components(spark, data_dir).collect()}
    assert got == expected
