"""Vector search and links, url rules and the quality scorer against plain Python versions."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.llm import forest, quality, search, urls

VECTORS = "vec_id long, embedding array<float>, label int, score string"


def _vectors(rng, n, dims=16):
    rows, base = [], rng.normal(size=(12, dims))
    for i in range(n):
        v = base[i % 12] + rng.normal(size=dims) * (0.05 if i % 3 else 1.5)
        rows.append((i, np.float32(v).tolist(), i % 2, "x"))
    copies = [(n + i, rows[2][1], 1, "x") for i in range(5)]
    bad = [None, [0.0] * dims, [float("nan")] * dims, [float("inf")] * dims, [None] * dims]
    odd = [(n + 10 + i, v, 1, None) for i, v in enumerate(bad)]
    return rows + copies + odd + [(n + 20, rows[2][1], None, None), (n + 21, [1.0, 2.0], 1, None)]


def _fine(v):
    return v is not None and all(x is not None and math.isfinite(x) for x in v)


def test_links_match_all_pairs(spark):
    rows = _vectors(np.random.default_rng(3), 900)
    found = {r.vec_id: r for r in forest.near_duplicates(spark.createDataFrame(rows, VECTORS), sample_rows=600).collect()}
    assert len(found) == len(rows)
    usable = [r for r in rows if _fine(r[1]) and any(r[1]) and r[2] is not None and len(r[1]) == 16]
    m = np.array([r[1] for r in usable], float)
    norm = np.sqrt((m * m).sum(1))
    label = np.array([r[2] for r in usable])
    near = (m @ m.T / norm[:, None] / norm >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    a, b = np.nonzero(near)
    root = forest.local_components(len(usable), a, b)
    expected = {r[0]: (0, r[0]) for r in rows}
    for i, r in enumerate(usable):
        expected[r[0]] = (int(near[i].sum()), usable[root[i]][0])
    assert {k: (r.n_links, r.component_id) for k, r in found.items()} == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_links_in_trees_many_splits_deep(spark):
    """Leaves are split from new samples twice; hardly any link just above the limit is lost."""
    rng = np.random.default_rng(4)
    one = rng.normal(size=(3000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    apart = rng.normal(size=one.shape)
    apart -= (apart * one).sum(1, keepdims=True) * one
    apart /= np.linalg.norm(apart, axis=1, keepdims=True)
    two = 0.935 * one + np.sqrt(1 - 0.935**2) * apart
    rows = [(i, v.tolist(), 1, None) for i, v in enumerate(np.concatenate([one, two]))]
    found = forest.near_duplicates(
        spark.createDataFrame(rows, VECTORS), sample_rows=300, leaf_rows=20, block_rows=40
    ).collect()
    assert len(found) == 6000 and all(r.n_links <= 1 and r.component_id in (r.vec_id, r.vec_id - 3000) for r in found)
    assert sum(r.n_links for r in found) >= 0.99 * 6000


def test_no_vectors(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert forest.near_duplicates(empty).collect() == []
    assert search.top_k(empty, F.col("vec_id") % 2 == 0).collect() == []


@pytest.mark.parametrize("n", [3, 400])
def test_highest_products_match_all_scores(spark, monkeypatch, n):
    monkeypatch.setattr(search, "_QUERIES", 20)
    monkeypatch.setattr(search, "_CANDIDATES", 90)
    rows = _vectors(np.random.default_rng(n), n)
    found = search.top_k(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 7 == 0, k=5).collect()
    whole = {r[0]: [math.floor(256 * x) for x in r[1]] for r in rows if _fine(r[1])}
    expected = []
    for q in whole:
        if q % 7 == 0:
            scores = [(-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q])]
            expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:5])]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_one_block_of_vectors_yields_only_the_highest(spark):
    vectors = spark.createDataFrame(_vectors(np.random.default_rng(1), 200)[:200], VECTORS)
    found = search._selected(vectors, F.col("vec_id") % 50 == 0, 5, "vec_id", "embedding", 256).groupBy("query_id").count()
    assert sorted(map(tuple, found.collect())) == [(0, 5), (50, 5), (100, 5), (150, 5)]


RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"),
         ("com/de/", "block"), ("example.org/es/a/b", "allow"), ("example.org/es/a", "block"), ("x.com/", "block"), ("org/", "allow")]


def _judged(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    best = None
    for rule, verdict in RULES:
        h, _, p = rule.partition("/")
        if (host == h or host.endswith("." + h)) and path.startswith("/" + p):
            best = max(best or (0, 0, "", ""), (len(rule), len(h), rule, verdict))
    return (host, path, best and best[2], best[3] if best else "allow")


def test_urls_match_a_scan_of_all_rules(spark):
    rng = random.Random(2)
    hosts = ["example.org", "WWW.Example.org", "org", "a.x.com", "x.com", "com", "notexample.org", "é.com", "", "x.com.", "a..org"]
    paths = ["", "/", "/es/", "/es", "/es/a", "/es/a/b/c", "/es/ab", "/en/1", "/en/12?x=/es/", "/fr/é", "/de/#a://b", "?q=1", "#/es/"]
    given = [f"{rng.choice(['http', 'https', ''])}://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(600)]
    given += [None, "", "example.org/es/", "a\nb://example.org/es/x\ny", "http://x.com/" + "a" * 50_000]
    pages = spark.createDataFrame([(i, u, "kept?") for i, u in enumerate(given)], "page_id long, url string, rule string")
    found = urls.judge(pages, spark.createDataFrame(RULES, "rule string, verdict string")).collect()
    assert len(found) == len(given)
    for r in found:
        assert (r.host, r.path, r.rule, r.verdict) == _judged(given[r.page_id]), given[r.page_id]
    assert urls.judge(pages.limit(0), spark.createDataFrame(RULES, "rule string, verdict string")).collect() == []


def test_quality_of_held_out_texts(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices(["an", "th", "er", "in", "so", "re"], k=rng.randrange(1, 4)))
    prose = lambda n: " ".join(word() + rng.choice(["", "", "", ",", "."]) for _ in range(n))
    # Spoilt versions of invented prose.
    spoil = [lambda t: t.upper().replace(" ", "!! "), lambda t: t.replace(" ", "$$$ "), lambda t: t.replace(" ", " | ")]
    rows = [(i, prose(rng.randrange(60, 300)), "k") for i in range(300)]
    rows = [(i, t if i % 4 else rng.choice(spoil)(t), k) for i, t, k in rows]
    rows += [(900, None, "k"), (901, "", "k"), (902, "a", "k"), (903, prose(90_000), "k")]
    found = {r.doc_id: r for r in quality.classify(spark.createDataFrame(rows, "doc_id long, text string, keep string")).collect()}
    right = sum(found[i].keep == bool(i % 4) for i in range(300))
    assert right >= 290 and found[903].keep and not any(found[i].keep for i in (900, 901, 902))
    assert quality.classify(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_long_and_short_texts_score_alike():
    rng = np.random.default_rng(3)
    scorer = quality.Scorer(rng.normal(size=1 << 18).astype(np.float32), 0.1)
    unit = b"a few plain words, again; "
    short, long = unit * 1000 + unit[:2], unit * 90_000 + unit[:2]
    assert len(short) < 1 << 15 < 1 << 20 < len(long)
    assert scorer.score(short) == pytest.approx(scorer.score(long), abs=1e-9)
