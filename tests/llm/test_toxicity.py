"""The clause grammar. All texts are made up for the test; so are the labels."""

from __future__ import annotations

import numpy as np
import pytest

from loglens.llm import toxicity

GRAMMAR = toxicity.Grammar()


def score(text: str, grammar: toxicity.Grammar = GRAMMAR) -> float:
    return float(grammar.score(grammar.features(text.encode())))


def test_clauses_are_scored_not_words():
    aimed, bare = score("You are an idiot."), score("What an idiot.")
    denied, quoted = score("You are not an idiot."), score("She said you are an idiot.")
    assert aimed > bare > max(denied, quoted) > score("You are welcome.")
    assert aimed >= 0.7 > denied
    assert score("An idiot, you know.") > bare  # the target may follow
    assert score("They will kill you.") > 0.7 > score("The frost will kill the plants.")
    assert score("Not now. You idiot!") == pytest.approx(score("You idiot! Not now."))  # a clause ends what came before
    assert score("IDIOT") == score("idiot") > score("idiotic") == score("")


def test_composition_equals_running_one_after_the_other():
    first = toxicity.Transducer.after((toxicity.NEGATION,), {toxicity.INSULT: toxicity.DENIED}, words=2)
    second = toxicity.Transducer.after((toxicity.TARGET,), {toxicity.INSULT: toxicity.AIMED})
    both = first.then(second)
    a = b = c = 0
    for symbol in np.random.default_rng(1).integers(0, 6, 500):
        between = first.out[a, symbol]
        assert both.out[c, symbol] == second.out[b, between]
        a, b, c = first.step[a, symbol], second.step[b, between], both.step[c, symbol]


def test_learns_stems_and_judges_other_documents(spark):
    rng = np.random.default_rng(5)
    plain = ["".join(rng.choice(list("abcdefghij"), 5)) for _ in range(400)]

    def text(toxic: bool, n: int) -> str:
        words = list(rng.choice(plain, n))
        for k in range(3 * toxic):
            words.insert(int(rng.integers(n)), "zorgu" + "aeiou"[k] + "m")
        return " ".join(words) + "."

    rows = [(i, text(i % 5 == 0, 60), int(i % 5 == 0)) for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    grammar = toxicity.learn(table.select("doc_id", "text"), table.where("doc_id < 600").select("doc_id", "toxic"))
    found = toxicity.score(table, grammar).where("doc_id >= 600").collect()
    assert sum(r.predicted == r.toxic for r in found) >= 0.97 * len(found)
    assert all(r.predicted == (r.score >= 0.7) for r in found)


def test_odd_rows(spark):
    long = "word " * 300_000
    rows = [(1, None), (2, ""), (None, "You idiot."), (1, "You idiot."), (3, long + "You idiot."), (4, "İdiot ß \0 …")]
    docs = spark.createDataFrame([(i, t, 9.0) for i, t in rows], "doc_id int, text string, score double")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id int, toxic int")
    grammar = toxicity.learn(docs, labels)  # nothing to learn from
    assert grammar.stems == {}
    found = toxicity.score(docs, grammar)
    assert found.columns == ["doc_id", "text", "score", "predicted"]
    scores = [r.score for r in found.collect()]
    assert scores[0] == scores[1] == scores[5] < 0.7 <= scores[2] == scores[3] and scores[4] > scores[0]
    assert toxicity.score(docs.limit(0), grammar).collect() == []
