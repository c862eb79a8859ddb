"""Connected components of links: chains, cycles, stars, self links and NULL ends."""

from __future__ import annotations

import random

from loglens.operators.graph import connected_components


def _expected(links):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def _found(spark, links):
    df = spark.createDataFrame(links, "x long, y long, other string" if len(links[0]) == 3 else "x long, y long")
    return {r.node: r.component for r in connected_components(df, "x", "y").collect()}


def test_long_chain_in_mixed_order(spark):
    nodes = list(range(300))
    random.Random(3).shuffle(nodes)
    links = list(zip(nodes, nodes[1:]))
    assert set(_found(spark, links).values()) == {0}


def test_random_links_with_self_links_and_nulls(spark):
    rng = random.Random(5)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(110)] + [(900, 900), (None, 4), (5, None)]
    assert _found(spark, links) == _expected(links)


def test_star_and_no_links(spark):
    assert set(_found(spark, [(500, i) for i in range(400)]).values()) == {0}
    assert _found(spark, [(None, None)]) == {}
