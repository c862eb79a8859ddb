"""SimHash groups against a brute-force comparison of all fingerprints."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from loglens.llm import simhash


def _slow_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    grams = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(g, seed=42).intdigest() for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def _slow_groups(fps, max_bits=4):
    group = {i: i for i in fps}
    changed = True
    while changed:
        changed = False
        for i in fps:
            for j in fps:
                if bin(fps[i] ^ fps[j]).count("1") <= max_bits and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_odd_and_copied_texts(spark):
    rng = random.Random(1)
    words = [f"w{i}é" for i in range(300)]
    base = [" ".join(rng.choices(words, k=400)) for _ in range(8)]
    texts = [None, "", " \t\n", "One", "one", "a b c d", "A B\x0bC  d e", "x" * 300_000, "   y"]
    for b in base:
        w = b.split()
        texts += [b, b.upper(), " ".join(w[:-1]), " ".join(w[:200] + ["new"] + w[200:])]
    rows = [(i * 7 % 101, t, 1) for i, t in enumerate(texts)]
    rows.append(rows[9])
    df = spark.createDataFrame(rows, "doc_id long, text string, fp int")
    found = simhash.near_duplicates(df).collect()
    fps = {i: _slow_fingerprint(t) for i, t, _ in rows}
    assert len(found) == len(rows)
    assert {r.doc_id: r.fp % (1 << 64) for r in found} == fps
    assert {r.doc_id: r.component_id for r in found} == _slow_groups(fps)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(df).collect() == []


def test_trie_walk_matches_all_pairs():
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 1 << 63, 40, np.uint64)
    fp = np.unique(np.concatenate([centres ^ (np.uint64(1) << rng.integers(0, 64, 40, np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 40, np.uint64)) for _ in range(30)]))
    found = simhash.trie_components(fp, np.array([0]), 3)
    a, b = np.nonzero(np.bitwise_count(fp[:, None] ^ fp[None]) <= 3)
    assert (found == simhash.local_components(len(fp), a, b)).all()


def test_more_fingerprints_use_more_blocks():
    for count in (10, 10**6, 10**9, 10**13):
        masks = simhash._agreeing_masks(count, 4)
        differing = (1 << 3) | (1 << 20) | (1 << 40) | (1 << 63)
        assert any(m & differing == 0 for m in masks)
