"""Sampling and mixing where ids are missing or shared. The texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from loglens.llm import mixing, quality


def test_quality_counts_all_words():
    rng = random.Random(1)
    words = [f"word{rng.randrange(5000)}" for _ in range(4000)]
    found = dict(zip(quality.HEURISTICS, quality.opinions(" ".join(words).encode())))
    assert not found["words that are one symbol"] and not found["one word again and again"]
    # Junk in every 20th place: a look at each 20th word would see nothing else, or none of it.
    for start in (0, 7):
        mixed = list(words)
        mixed[start::20] = ["|"] * len(mixed[start::20])
        assert quality.opinions(" ".join(mixed).encode()) == list(found.values())
    often = [w if i % 20 == 3 else "spam" if i % 3 else w for i, w in enumerate(words)]
    assert dict(zip(quality.HEURISTICS, quality.opinions(" ".join(often).encode())))["one word again and again"]


def test_fitting_sample_is_bounded_without_ids(spark):
    docs = spark.range(3000).select(F.lit(None).cast("long").alias("doc_id"), F.concat(F.lit("text "), F.col("id")).cast("binary").alias("text"))
    for rows in (docs, docs.withColumn("doc_id", F.lit(7))):
        sample = quality._sample(rows, 3000, 100, 1 << 20)
        assert 80 <= len(sample) <= 100
        assert 0 < sum(map(len, quality._sample(rows, 3000, 100, 300))) <= 300
    copies = docs.limit(1).crossJoin(spark.range(2000)).select("doc_id", "text")
    assert len(quality._sample(copies, 2000, 100, 1 << 20)) <= 100


def test_targets_are_met_without_ids(spark):
    rng = random.Random(2)
    rows = [(i if i % 2 else None, " ".join(["w"] * rng.randrange(1, 9)) + f" {i}", "abc"[i % 3]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = {s: sum(len(t.split()) for _, t, own in rows if own == s) for s in "abc"}
    target = mixing.targets(sizes)
    taken = mixing.mixed(docs).groupBy("source").agg(F.sum(F.size(F.split("text", " "))).alias("n")).collect()
    assert all(abs(r.n - target[r.source]) <= 20 for r in taken), (taken, target)
