"""The divergence audit against counting term by term."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from loglens.llm import divergence


def term_by_term(rows: list[tuple], least_docs: int, top: int) -> set[tuple]:
    uses, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m.group().lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        uses[lang, source].update(terms)
        uses[lang].update(terms)
        docs[lang].update(set(terms))
        groups[lang].add(source)
    out = set()
    for lang, sources in groups.items():
        kept = [t for t in uses[lang] if docs[lang][t] >= least_docs]

        def shares(n: Counter) -> dict:
            total = sum(n[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 1_000_000_000 * (n[t] + 2) // total for t in kept}

        def apart(p: int, q: int) -> int:
            return (p - q) ** 2 // (p + q)

        p, q = {s: shares(uses[lang, s]) for s in sources}, shares(uses[lang])
        for s in sources:
            pairs = [(-sum(apart(p[s][t], p[o][t]) for t in kept), o.encode()) for o in sources - {s}]
            terms = [(-apart(p[s][t], q[t]), t.encode()) for t in kept if uses[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -v, i) for i, (v, item) in enumerate(found, 1)}
    return out


def test_equals_counting_term_by_term(spark, monkeypatch):
    rng = random.Random(3)
    words = [a + b for a in ("Ab", "be", "CÉ", "dé", "x", "日本") for b in ("", "na", "Ö", "qu", "rst", "ü", "wo", "zz")]
    rows = []
    for _ in range(400):
        lang, source = rng.choice(["en", "en", "fr", None]), rng.choice(["a", "b", "é", "Z", None])
        text = " ".join(words[min(int(rng.expovariate(0.1)), len(words) - 1)] + rng.choice(["", ".", "9", "_"]) for _ in range(rng.randrange(40)))
        rows.append((text, lang, source))
    rows += rows[:20]  # repeated rows count again
    rows += [(None, "en", "silent"), ("", None, "silent"), ("one word", "rare", "a"), (None, "rare", "b"), ("lonely " * 9, "alone", "a")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, n int, term string")
    expected = term_by_term(rows, 4, 3)
    assert {tuple(r) for r in divergence.audit(docs, least_docs=4, top_terms=3).collect()} == expected


def test_many_blocks_of_terms_and_long_texts(spark, monkeypatch):
    monkeypatch.setattr(divergence, "_CELLS", 50)
    letters = "abcdefghijklmnop"
    words = [a + b for a in letters for b in letters]
    rng = random.Random(4)
    rows = [(" ".join(rng.choices(words, k=300)), "en", s) for s in "pqrst" for _ in range(8)]
    rows.append(("aa " * 2_000_000 + "ab", "en", "p"))
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    assert {tuple(r) for r in divergence.audit(docs, least_docs=3).collect()} == term_by_term(rows, 3, 10)


def test_no_documents(spark):
    assert divergence.audit(spark.createDataFrame([], "text string, lang string, source string")).collect() == []
