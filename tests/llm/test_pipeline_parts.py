"""Language, token files, packing, mixing and repeated passages against plain Python versions."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loglens.llm import language, mixing, packing, passages, queries, tokens

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer files")
SCHEMA = "doc_id long, text string, lang string, source string, n_words int"

# Invented texts, odd ones among them.
ODD = [None, "", " \n\t ", "1234 !!", "Ünï x  y z", "it's <|endoftext|> İstanbul ΣΑΣ", "éa ́b", "a" * 50_000, "same words", "same words"]


def _rows(texts):
    return [(i, t, None if i % 7 == 3 else "xy"[i % 2], None if i % 5 == 4 else f"s{i % 4}", i) for i, t in enumerate(texts)]


@needs_tokenizer
def test_token_files_round_trip(spark, tmp_path):
    rng = random.Random(4)
    texts = ODD + [" ".join(rng.choices(["alpha", "beta,", "Gamma.", "über", "x1"], k=rng.randrange(900))) for _ in range(40)]
    rows = _rows(texts)
    rng.shuffle(rows)
    tokens.write_token_files(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "out"), TOKENIZER)
    found = sorted(tokens.read_token_files(spark, str(tmp_path / "out")).collect())
    whole = Tokenizer.from_file(TOKENIZER)
    start = 0
    for r, (i, text) in zip(found, enumerate(texts), strict=True):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [1]
        assert (r.doc_id, r.start, r.n_tokens) == (i, start, len(ids))
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        start += len(ids)


@needs_tokenizer
def test_no_documents_no_tokens(spark, tmp_path):
    empty = spark.createDataFrame([], SCHEMA)
    tokens.write_token_files(empty, str(tmp_path / "out"), TOKENIZER)
    assert tokens.read_token_files(spark, str(tmp_path / "out")).collect() == []
    assert packing.pack(packing.cut(empty, TOKENIZER), ["doc_id", "piece"]).collect() == []


def test_ranks_of_all_sizes():
    ranks = np.array([0, 255, 256, 65_535, 65_536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    assert (tokens.unpack_ranks(*tokens.pack_ranks(ranks), len(ranks)) == ranks).all()
    assert len(tokens.unpack_ranks(*tokens.pack_ranks(ranks[:0]), 0)) == 0


@needs_tokenizer
def test_pieces_fill_sequences_without_gaps(spark):
    texts = ODD + ["word " * n for n in range(1, 60)]
    pieces = packing.cut(spark.createDataFrame(_rows(texts), SCHEMA), TOKENIZER, max_tokens=64)
    found = packing.pack(pieces, ["doc_id", "piece"], capacity=64).collect()
    whole = Tokenizer.from_file(TOKENIZER)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in found:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        own = sorted(by_doc[i], key=lambda r: r.piece)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist()
        assert ids == whole.encode(text or "", add_special_tokens=False).ids + [1]
        assert [r.start for r in own] == list(range(0, len(ids), 64))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    total = sum(r.length for r in found)
    assert len(by_sequence) <= -(-total // 64) + 1


@pytest.mark.parametrize("seed", range(4))
def test_plan_places_every_piece_once(seed):
    rng = random.Random(seed)
    counts = Counter(rng.choices(range(1, 101), k=rng.choice([3, 50, 2000])))
    rows = packing.plan(counts, 100)
    used = defaultdict(list)
    for length, own in rows.groupby("length"):
        edges = own["first"].tolist() + [counts[length]]
        for (_, r), end in zip(own.iterrows(), edges[1:]):
            for k in range(end - r["first"]):
                used[r["sequence"] + k].append((r["offset"], length))
    assert sum(map(len, used.values())) == sum(counts.values())
    for places in used.values():
        places.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and sum(places[-1]) <= 100


def test_gaps_are_filled_with_pieces_that_remain():
    # 60 leaves a gap of 40: 20 + 20 and 15 + 15 + 10 would need pieces twice, 18 + 12 + 10 is there.
    assert packing.plan({60: 1, 20: 1, 18: 1, 15: 1, 12: 1, 10: 1}, 100).query("sequence == 0")["length"].sum() == 100
    rng = random.Random(3)
    for _ in range(300):
        pieces = rng.choices(range(1, 30), k=rng.randrange(1, 8))
        lengths = packing._Lengths(Counter(pieces + [7, 9, 9]), 40)
        for x in (9, 7, 9):  # lengths that come and go leave no trace in the index
            lengths.take(x)
        gap = rng.randrange(1, 41)
        found = lengths.exactly(gap)
        possible = any(sum(c) == gap for k in (1, 2, 3) for c in combinations(pieces, k))
        assert bool(found) == possible and not Counter(found) - Counter(pieces) and sum(found) in (0, gap)


def test_packing_odd_lengths(spark):
    df = spark.createDataFrame([(1, None, 5), (2, 0, 5), (3, 4, 5), (4, 4, 5), (4, 4, 5)], "id long, length int, offset int")
    found = packing.pack(df, ["id"], capacity=8)
    assert found.columns == ["id", "length", "sequence_id", "offset"]
    assert sorted((r.id, r.sequence_id is None) for r in found.collect()) == [(1, True), (2, True), (3, False), (4, False), (4, False)]
    with pytest.raises(ValueError):
        packing.pack(df, ["id"], capacity=3)


def test_targets_share_all_words_up_to_the_most_repeats():
    sizes = {"b": 100, "a": 1000, None: 10, "c": 0}
    found = mixing.targets(sizes)
    assert found == {"a": 780.0, "b": 300.0, "c": 0.0, None: 30.0}
    assert mixing.targets({}) == {}


def test_mix_meets_targets(spark):
    rng = random.Random(8)
    texts = ODD + ["w " * rng.randrange(1, 40) for _ in range(1500)]
    docs = spark.createDataFrame(_rows(texts), SCHEMA)
    found = mixing.taken(docs).collect()
    words = Counter()
    for r in found:
        assert r.size == len((texts[r.doc_id] or "").encode().split()) and r.copies <= 3
        words[r.source] += r.size * r.copies
    assert len(found) == len(texts)
    for r in found:
        assert abs(words[r.source] - r.target) <= 40
    out = mixing.mixed(docs)
    assert out.columns == docs.columns
    copies = {r.doc_id: r.copies for r in found if r.copies}
    assert Counter(r.doc_id for r in out.collect()) == copies
    assert mixing.mixed(docs.limit(0)).collect() == []


def test_words_taken_are_those_in_the_mix(spark, monkeypatch):
    rows = _rows(["w " * (1 + i % 30) for i in range(300)]) + [(None, "a b", None, "s1", 0), (5, "c", None, "s0", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    monkeypatch.setattr(queries, "read_table", lambda *_: docs)
    expected = sorted((r.doc_id or -1, r.size, r.size * r.copies) for r in mixing.taken(docs).collect())
    assert sorted((r.doc_id or -1, r.size, r.taken) for r in queries.source_mix(spark, "").collect()) == expected
    whole = mixing.mixed
    monkeypatch.setattr(mixing, "mixed", lambda docs, **plan: whole(docs, **plan).where("source = 's1'"))
    found = queries.source_mix(spark, "").collect()
    assert len(found) == len(rows)
    assert sum(r.taken for r in found) == sum(len(r.text.split()) for r in mixing.mixed(docs).collect())


def test_shards_grow_with_the_words(spark):
    docs = spark.createDataFrame(_rows(["w " * (1 + i % 30) for i in range(3000)]), SCHEMA)
    words = 100 * sum(range(1, 31))
    for shard_words in (500, 5000, 10**9):
        mix = mixing.Mix(shard_words=shard_words)
        out = mixing.mixed(docs, mix).select(F.spark_partition_id().alias("shard"), F.size(F.split("text", " ")).alias("n"))
        shards = [r.n for r in out.groupBy("shard").agg(F.sum("n").alias("n")).collect()]
        assert len(shards) == -(-words // shard_words)
        assert max(shards) < 3 * words / len(shards)  # each is near its share
        copies = sum(r.copies for r in mixing.taken(docs, mix).collect())
        assert copies == out.count()


def test_splitting_tree_keeps_every_quota():
    quotas = np.array([1000, 7, 0, 501])
    dealt = mixing.deal(quotas, 7, np.random.default_rng(1))
    assert (dealt.sum(0) == quotas).all() and np.ptp(dealt.sum(1)) <= 3


def _left(texts, window):
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i : i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return out


def test_repeated_passages_match_a_count_of_all_windows(spark):
    rng = random.Random(6)
    new = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    shared = [new(n) for n in (12, 13, 30, 90, 300)]
    texts = list(ODD)
    for _ in range(60):
        words = new(rng.randrange(30))
        for _ in range(rng.randrange(4)):
            own = rng.choice(shared)
            a = rng.randrange(len(own))
            words += own[a : a + rng.randrange(1, 200)] + new(rng.randrange(20))
        texts.append(rng.choice([" ", "\n", "\x0b "]).join(words))
    texts += ["For " * 200, "a b c d e " * 60, "x " + "a b c d e " * 30, " ".join(shared[4]), " ".join(shared[4])]
    texts.append(" ".join(new(20) * 2))
    df = spark.createDataFrame(_rows(texts), SCHEMA)
    found = {r.doc_id: r for r in passages.remove_repeated(df, window=12).collect()}
    assert len(found) == len(texts)
    for i, (n_words, n_removed, left) in enumerate(_left(texts, 12)):
        r = found[i]
        assert (r.n_words, r.n_removed) == (n_words, n_removed), texts[i]
        assert r.text == (left if n_removed else texts[i])
    assert passages.remove_repeated(df.limit(0)).collect() == []


def test_repeated_rows_repeat_each_other(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text, None, None, 0)] * 5 + [(2, "a " + text + " b", None, None, 0), (3, "c " * 9, None, None, 0)], SCHEMA)
    found = sorted((r.doc_id, r.n_removed, r.text) for r in passages.remove_repeated(docs, window=12).collect())
    assert found == [(1, 40, "")] * 5 + [(2, 40, "a b"), (3, 0, "c " * 9)]


def test_automaton_matches_whole_words_only():
    automaton = passages.PassageAutomaton([[b"a", b"b"], [b"b", b"cd"], [b"a", b"b"]])
    assert np.flatnonzero(automaton.covered(b"x a b cd b c d ab a b".split())).tolist() == [1, 2, 3, 8, 9]
    assert len(automaton.covered([])) == 0


def _invented(rng, syllables, n):
    return " ".join("".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(n))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(9)
    kinds = {"aa": ["ka", "to", "mi", "ré"], "bb": ["sch", "unt", "ör", "mi"]}
    rows = [(i, _invented(rng, kinds[k], 60), k, None, 0) for i, k in enumerate(["aa", "bb"] * 60)]
    trees = language.learn(spark.createDataFrame(rows[:80] + [(900, None, "aa", None, 0), (901, "x", None, None, 0)], SCHEMA))
    long = (902, rows[0][1] * 5000, None, None, 0)
    found = {r.doc_id: r for r in language.identify(spark.createDataFrame(rows[80:] + [long], SCHEMA), trees).collect()}
    assert all(found[i].lang_pred == k for i, _, k, _, _ in rows[80:]) and found[902].lang_pred == "aa"
    odd = language.identify(spark.createDataFrame(_rows(ODD), SCHEMA), trees).collect()
    assert [r.lang_pred == "und" for r in odd] == [True] * 4 + [False] * 6
    assert all(0 <= r.score <= 1 for r in odd)
    assert language.learn(spark.createDataFrame([], SCHEMA)) is None
    assert {r.lang_pred for r in language.identify(spark.createDataFrame(rows, SCHEMA), None).collect()} == {"und"}


def test_code_lengths_are_exact_sums():
    texts = [b"abcabd", b"abcabc"]
    grams = np.concatenate([language._grams(b"   " + t) for t in texts])
    gram, n = np.unique(grams, return_counts=True)
    trees = language.ContextTrees.from_counts(["x"], np.zeros(len(gram), int), gram, n)
    # After "cab" came c and d, once each: (1 of 2 + 2 escapes); "z" escapes from four contexts to any of 256 bytes.
    assert np.isclose(trees.bits(language._grams(b"cabc"))[0, 0], 2)
    whole = trees.code_lengths([b"abcabz", b""])
    assert np.isclose(whole[0, 0], sum(trees.bits(language._grams(b"   abcabz"))[:, 0])) and whole[1, 0] == 0
