"""Stages of the corpus pipeline on documents whose ids do not tell them apart."""

from __future__ import annotations

import corpus_pipeline


def test_near_duplicates_with_missing_and_shared_ids(spark):
    # Invented texts; each letter stands for one that resembles no other.
    text = {c: " ".join(f"{c}{i}" for i in range(50)) for c in "abcdef"}
    rows = [(None, "a"), (None, "b"), (7, "c"), (7, "d"), (3, "d"), (None, "c"), (9, "e"), (9, "e"), (None, "f"), (None, "f")]
    docs = spark.createDataFrame([(i, text[c], c) for i, c in rows], "doc_id long, text string, source string")
    found = corpus_pipeline.distinct_documents(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted((r.source, r.doc_id) for r in found.collect()) == [
        ("a", None), ("b", None), ("c", 7), ("d", 3), ("e", 9), ("f", None)
    ]
    assert corpus_pipeline.distinct_documents(spark, docs.limit(0), "").collect() == []


def test_columns_of_any_name_pass_through(spark):
    names = "doc_id long, text string, lang string, source string, n_chars long, row string, score double, lang_pred int, place int, tags map<string,int>"
    # Invented texts, long enough to be told apart.
    rows = [
        (i, " ".join(f"{'abc'[i % 3]}{i}x{k}" for k in range(60)), None if i % 2 else "xx", "st"[i % 2], 1, f"r{i}", i / 2, i, -i, {"k": i})
        for i in range(12)
    ] + [(99, "12 34", None, None, 5, "gone", 0.0, 0, 0, None)]
    docs = spark.createDataFrame(rows, names)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = {r.doc_id: r for r in docs.collect()}
        docs = stage(spark, docs, "")
        found = docs.collect()
        assert docs.columns == [c.split()[0] for c in names.split(", ")], name
        for r in found:
            assert all(r[c] == before[r.doc_id][c] for c in ("source", "row", "score", "lang_pred", "place", "tags")), name
        if name != "mixing":
            assert {r.doc_id for r in found} == set(range(12)), name
        docs = spark.createDataFrame(found, docs.schema)
