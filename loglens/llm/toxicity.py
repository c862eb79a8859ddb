"""Toxicity by a weighted grammar of clauses.

A lexicon of words and stems, written down for four languages and extended
from labelled documents, reads every word as one symbol: insult, threat,
target, negation, report or other.  Small transducers rewrite these symbols: an
insult after a negation is denied, one after "said" is quoted, one with a
target in its clause is aimed, and a threat counts only with a target.  Their
composition is one machine that every clause with an offence runs through.
The strengths of what it writes, by kind, give a document its score through a
logistic function fitted to the labels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import sliced, small_batches, utf8

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, AIMED, THREATENED, DENIED, QUOTED = range(10)
_SYMBOLS = 10
#: What the machine can write about an offence, in the order of a document's features.
KINDS = (INSULT, AIMED, THREATENED, DENIED, QUOTED)

#: Words of each symbol in English, German, French and Spanish.
WORDS = {
    INSULT: "idiot idiots moron morons stupid dumb loser losers trash scum clown pathetic worthless disgusting "
    "dummkopf arschloch abschaum versager imbécile crétin connard ordure imbécil idiota estúpido basura perdedor",
    THREAT: "kill hurt destroy beat stab töten umbringen verprügeln tuer frapper détruire matar golpear destruir",
    TARGET: "you your u he she they them du dich ihr euch sie tu toi te vous ils elles tú usted ustedes vosotros ellos",
    NEGATION: "not no never without isn aren wasn don nicht kein keine nie pas jamais aucun nunca jamás sin",
    REPORT: "said says told wrote called quoted sagte schrieb nannte dit disait écrit appelé dijo escribió llamó",
}
_WRITTEN = 5.0  # strength of an offence that is in WORDS
_STEM = range(3, 10)  # letters of a stem
_CLAUSE = re.compile(r"[^.!?;\n]+")
_WORD = re.compile(r"[^\W\d_]+")
_SPACES = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(256))


@dataclass(frozen=True)
class Transducer:
    """Reads and writes one symbol a word: ``step[state, symbol]`` is the next state, ``out[state, symbol]`` is written."""

    step: np.ndarray
    out: np.ndarray

    @classmethod
    def after(cls, triggers: tuple, change: dict, words: int | None = None) -> Transducer:
        """Once a trigger is read, ``change`` symbols in as many ``words`` as given, or up to the clause's end."""
        left = np.arange(2 if words is None else words + 1)
        step = np.repeat(left if words is None else np.maximum(left - 1, 0), _SYMBOLS).reshape(-1, _SYMBOLS)
        out = np.tile(np.arange(_SYMBOLS), (len(left), 1))
        step[:, list(triggers)] = left[-1]
        for symbol, written in change.items():
            out[1:, symbol] = written
        return cls(step, out)

    def then(self, other: Transducer) -> Transducer:
        """The composition: ``other`` reads what this one writes."""
        n = len(other.step)
        inner, read = np.arange(n)[None, :, None], self.out[:, None, :]
        step = self.step[:, None, :] * n + other.step[inner, read]
        return Transducer(step.reshape(-1, _SYMBOLS), other.out[inner, read].reshape(-1, _SYMBOLS))


MACHINE = (
    Transducer.after((NEGATION,), {INSULT: DENIED, THREAT: DENIED}, words=3)
    .then(Transducer.after((REPORT,), {INSULT: QUOTED, THREAT: QUOTED}))
    .then(Transducer.after((TARGET,), {INSULT: AIMED}))
    .then(Transducer.after((INSULT,), {TARGET: AIMED}, words=4))
    .then(Transducer.after((THREAT,), {TARGET: THREATENED}, words=3))
)


@dataclass
class Grammar:
    """A lexicon and the weights of what ``MACHINE`` writes; the defaults hold where there are no labels."""

    stems: dict[str, float] = field(default_factory=dict)  # strength of words that begin so
    weights: np.ndarray = field(default_factory=lambda: np.array([2.0, 2.5, 2.5, 0.5, 0.5, 0.3]))
    bias: float = -2.5

    def __post_init__(self) -> None:
        self.symbols = {w: s for s, words in WORDS.items() for w in words.split()}
        self.finder = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for stem in self.stems:
            self.finder.add_word(f" {stem}")
        for word, symbol in self.symbols.items():
            if symbol in (INSULT, THREAT):
                self.finder.add_word(f" {word} ")
        self.finder.make_automaton()

    def symbol(self, word: str) -> tuple[int, float]:
        """A word's symbol and strength; of several stems the longest counts."""
        found = self.symbols.get(word, OTHER)
        if found in (INSULT, THREAT):
            return found, _WRITTEN
        for n in range(min(len(word), _STEM[-1]), _STEM[0] - 1, -1):
            if word[:n] in self.stems:
                return INSULT, self.stems[word[:n]]
        return found, 0.0

    def features(self, text: bytes) -> np.ndarray:
        """How strong a text's offences are, by kind, and all of them for every hundred words."""
        low = text.decode("utf-8", "replace").lower()
        plain = f" {low.encode().translate(_SPACES).decode()} "
        hits = [end for end, _ in self.finder.iter(plain)]
        strength = np.zeros(_SYMBOLS)
        if hits:
            at = 0
            for clause in _CLAUSE.finditer(low):
                # Position i of the text is position i + 1 of ``plain``.
                while at < len(hits) and hits[at] <= clause.start():
                    at += 1
                if at == len(hits):
                    break
                if hits[at] <= clause.end() + 1:
                    self._run(clause.group(), strength)
        kinds = strength[list(KINDS)]
        return np.log1p(np.append(kinds, 100 * kinds.sum() / max(1, plain.count(" ") - 1)))

    def _run(self, clause: str, strength: np.ndarray) -> None:
        state, last = 0, 0.0
        for word in _WORD.findall(clause):
            symbol, own = self.symbol(word)
            last = own or last
            written = MACHINE.out[state, symbol]
            state = MACHINE.step[state, symbol]
            if written in KINDS:
                strength[written] += last

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights + self.bias, -30, 30)))

    def fitted(self, features: np.ndarray, toxic: np.ndarray) -> Grammar:
        """Weights by penalised logistic regression around the present ones, in Newton steps of bounded length."""
        x = np.column_stack([features, np.ones(len(features))])
        start = np.append(self.weights, self.bias)
        w = start.copy()
        for _ in range(100):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope = x.T @ (toxic - p) - (w - start)
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(w)), slope)
            w = w + step / max(1, 2 * np.abs(step).max())
        return Grammar(self.stems, w[:-1], float(w[-1]))


def _different(rows: DataFrame) -> DataFrame:
    """One of the rows whose texts share the word triple with the smallest hash.

    Copies with few changes mostly do.  A large group of them would make all of its words look telling.
    """
    words = F.split(F.col("text").cast("string"), r"\s+")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - 2, F.lit(1)))
    least = F.array_min(F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, 3))))
    keyed = rows.select("*", words.alias("words")).select("text", "label", least.alias("triple"))
    return keyed.groupBy("label", "triple").agg(F.min("text").alias("text")).select("text", "label")


def _stem_counts(rows: DataFrame) -> DataFrame:
    """``stem, toxic, clean``: documents of either label with a word that begins so."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = (Counter(), Counter())
            for text, toxic in zip(sliced(batch.column(0)), batch.column(1).to_pylist()):
                words = set(_WORD.findall(text.decode("utf-8", "replace").lower()))
                seen[toxic].update({w[:n] for w in words for n in _STEM if n <= len(w)})
            stems = list(seen[0] | seen[1])
            counts = [pa.array([kind[s] for s in stems], pa.int64()) for kind in (seen[1], seen[0])]
            yield pa.RecordBatch.from_arrays([pa.array(stems, pa.string()), *counts], ["stem", "toxic", "clean"])

    counted = rows.mapInArrow(count, "stem string, toxic long, clean long")
    return counted.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _offensive(stems: DataFrame, toxic: int, clean: int, most: int) -> dict[str, float]:
    """Stems that toxic documents have far more often, with the logarithm of how much more."""
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    sure = odds / F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    likely = stems.where("toxic >= 3").withColumns({"odds": odds, "sure": sure}).where("odds > 1.5 AND sure > 2.5")
    found = {r["stem"]: r for r in likely.orderBy(F.col("sure").desc(), "stem").limit(most).collect()}
    # A stem is left out if one letter more finds the same documents.
    longer = {(s[:-1], r["toxic"], r["clean"]) for s, r in found.items()}
    return {s: min(r["odds"], 6.0) for s, r in found.items() if (s, r["toxic"], r["clean"]) not in longer}


def learn(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_labels: int = 10_000,
    max_stems: int = 5_000,
) -> Grammar:
    """The grammar that ``labels`` (1 toxic, 0 not) of some documents teach.

    Fitting reads ``max_labels`` labels, chosen by a hash, and the whole texts
    they belong to; at most ``max_stems`` stems join the lexicon.  Rows without
    an id or a label teach nothing, and without toxic and clean documents the
    written lexicon and weights hold.
    """
    small_batches(docs)
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    chosen = known.where("id IS NOT NULL AND label IN (0, 1)").orderBy(F.xxhash64("id", "label"), "id", "label").limit(max_labels)
    texts = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text"))
    rows = _different(texts.join(F.broadcast(chosen), "id").select("text", "label"))  # max_labels rows of two numbers
    # A stem that is only found by chance must not count where the weights are fitted.
    for_stems = F.pmod(F.xxhash64("text"), F.lit(3)) > 0
    totals = {r["label"]: r["count"] for r in rows.where(for_stems).groupBy("label").count().collect()}
    if len(totals) < 2:
        return Grammar()
    grammar = Grammar(_offensive(_stem_counts(rows.where(for_stems)), totals[1], totals[0], max_stems))
    shared = docs.sparkSession.sparkContext.broadcast(grammar)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.features(t) for t in sliced(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64())), batch.column(1)], ["x", "label"])

    # Ids may repeat in ``docs``, so the rows are bounded once more.
    fit = rows.where(~for_stems).mapInArrow(measure, "x array<double>, label int").limit(2 * max_labels).toPandas()
    if fit.empty:
        return grammar
    return grammar.fitted(np.stack(fit["x"].to_numpy()), fit["label"].to_numpy(float))


def score(docs: DataFrame, grammar: Grammar, text_col: str = "text", least: float = 0.7) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: more likely toxic) and ``predicted`` (1 from ``least`` on, else 0).

    Whole texts are read.  A NULL text counts as empty and has the score of a
    text without offences; repeated rows give repeated results.  Existing
    columns with the new names are replaced.
    """
    small_batches(docs)
    shared = docs.sparkSession.sparkContext.broadcast(grammar)

    @F.arrow_udf("double")
    def judge(column: pa.Array) -> pa.Array:
        found = [shared.value.features(t) for t in sliced(column)]
        return pa.array(shared.value.score(np.array(found)) if found else [], pa.float64())

    kept = [c for c in docs.columns if c not in ("score", "predicted")]
    judged = docs.select(*kept, judge(utf8(text_col)).alias("score"))
    return judged.withColumn("predicted", (F.col("score") >= least).cast("int"))
