"""Quality of documents from overlapping heuristics, without labels.

Several heuristics vote on each text: good, bad or silent.  Expectation
maximisation over how often each combination of votes occurs in the whole
corpus estimates how accurate each heuristic is, and with that how likely a
text with given votes is good.  These likelihoods train a linear scorer on
hashed byte trigrams, which also judges texts on which the heuristics are silent.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import sliced, small_batches, utf8

_BUCKETS = 1 << 18
_STRETCH = 200  # words
_SYMBOLS = b"#$%&*+<=>@[\\]^_`{|}~"
_UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MARKS = bytes(c for c in range(33, 127) if not chr(c).isalpha())

#: What the heuristics look for. All but the last vote bad when they find it; the last votes good.
HEURISTICS = (
    "many symbols", "few letters", "many capitals", "many exclamation marks",
    "one word again and again", "few different words", "words that are one symbol", "reads like prose",
)


def opinions(text: bytes) -> list[bool]:
    """Which of ``HEURISTICS`` a text shows; none for a text of under five words."""
    words = text.split()
    n = len(words)
    if n < 5:
        return [False] * len(HEURISTICS)
    kinds = Counter(words)
    repeats = max(kinds.values()) / n if n >= 20 else 0
    # Long texts repeat words anyway, so different words are counted in stretches that cover the text.
    stretches = max(1, round(n / _STRETCH))
    edges = [n * i // stretches for i in range(stretches + 1)]
    different = sum(len(set(words[a:b])) / (b - a) for a, b in zip(edges, edges[1:])) / stretches
    marks = (len(text) - len(text.translate(None, _MARKS))) / len(text)
    capitals = (len(text) - len(text.translate(None, _UPPER))) / len(text)
    return [
        len(text) - len(text.translate(None, _SYMBOLS)) > 0.3 * n,
        marks > 0.15,
        capitals > 0.3,
        text.count(b"!") > 0.2 * n,
        repeats > 0.25,
        n >= 20 and different < 0.35,
        sum(kinds[mark] for mark in (b"|", b"-", b"*", b">")) > 0.1 * n,
        marks < 0.06 and capitals < 0.1 and repeats < 0.15,
    ]


def votes(text: bytes) -> int:
    """The text's opinions as one number, a bit each."""
    return sum(1 << i for i, found in enumerate(opinions(text)) if found)


def estimate(patterns: np.ndarray, counts: np.ndarray, share: float = 0.8, steps: int = 100) -> np.ndarray:
    """How likely texts with each combination of votes are good.

    Each heuristic is right with a probability of its own when it votes, and
    says nothing when it is silent.  Expectation maximisation finds these
    probabilities from how the votes agree.  ``share`` of the texts are taken
    to be good before any vote; silence could not tell this share.
    """
    voted = (patterns[:, None] >> np.arange(len(HEURISTICS)) & 1).astype(float)
    says_good = np.arange(len(HEURISTICS)) == len(HEURISTICS) - 1
    right = np.full(len(HEURISTICS), 0.8)
    for _ in range(steps):
        weight = np.log(right / (1 - right)) * np.where(says_good, 1, -1)
        good = 1 / (1 + np.exp(-(np.log(share / (1 - share)) + voted @ weight)))
        agree = np.where(says_good, good[:, None], 1 - good[:, None]) * voted
        total = counts @ voted
        right = np.clip((counts @ agree + 4) / (total + 5), 0.55, 0.99)
    return good


def trigrams(text: bytes) -> np.ndarray:
    """The bucket of every three consecutive bytes."""
    b = np.frombuffer(text, np.uint8).astype(np.uint32)
    return ((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)) >> np.uint32(14)


@dataclass
class Scorer:
    """Good and bad texts by the mean weight of their trigrams."""

    weights: np.ndarray
    bias: float

    @classmethod
    def train(cls, texts: list[bytes], good: np.ndarray, passes: int = 12, seed: int = 1) -> Scorer:
        """Logistic regression on how likely each text is good, by AdaGrad."""
        rng = np.random.default_rng(seed)
        features = []
        for text in texts:
            bucket, n = np.unique(trigrams(text), return_counts=True)
            features.append((bucket, np.sqrt(n / n.sum())))
        weights, pace = np.zeros(_BUCKETS), np.full(_BUCKETS, 1e-3)
        bias = 0.0
        for _ in range(passes):
            for i in rng.permutation(len(texts)):
                bucket, x = features[i]
                error = 1 / (1 + np.exp(-np.clip(weights[bucket] @ x + bias, -30, 30))) - good[i]
                step = error * x
                pace[bucket] += step * step
                weights[bucket] -= 0.3 * step / np.sqrt(pace[bucket])
                bias -= 0.02 * error
        return cls(weights.astype(np.float32), bias)

    def score(self, text: bytes) -> float:
        """How likely a text is good; whole texts, in bounded memory."""
        if len(text) < 1 << 15:  # sorting a short text's trigrams is cheaper than counting in all buckets
            bucket, n = np.unique(trigrams(text), return_counts=True)
        else:
            counts = np.zeros(_BUCKETS, np.int64)
            for part in range(0, len(text) - 2, 1 << 20):
                counts += np.bincount(trigrams(text[part : part + (1 << 20) + 2]), minlength=_BUCKETS)
            bucket = np.flatnonzero(counts)
            n = counts[bucket]
        x = np.sqrt(n / n.sum())
        return float(1 / (1 + np.exp(-np.clip(self.weights[bucket] @ x + self.bias, -30, 30))))


def _sample(rows: DataFrame, total: int, most: int, most_bytes: int) -> list[bytes]:
    """Texts of three bytes or more in the order of a hash, within both bounds."""
    drawn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40))
    near = rows.where((drawn < min(1.0, 2 * most / total) * (1 << 40)) & (F.length("text") > 2))
    # Only hashes and sizes are ranked; the texts that fit are fetched after.
    ranked = near.select(drawn.alias("drawn"), F.length("text").alias("size")).orderBy("drawn", "size").limit(most).toPandas()
    fits = ranked[ranked["size"].cumsum() <= most_bytes]
    if fits.empty:
        return []
    found = near.where(drawn <= int(fits["drawn"].iloc[-1])).select("text").limit(len(fits))
    return [bytes(r["text"]) for r in found.collect()]


def classify(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_docs: int = 4_000,
    sample_bytes: int = 64 << 20,
    least: float = 0.5,
) -> DataFrame:
    """``doc_id, score, keep``: how likely each document is good, and whether that is ``least`` or more.

    All documents count for the accuracy of the heuristics; the scorer is
    trained on a sample of ``sample_docs`` documents and ``sample_bytes`` at most,
    chosen by a hash of id and text, so ids may be NULL or shared.  A text that is NULL or has under
    three bytes has score 0.  Repeated rows give repeated results; other
    columns are ignored.
    """
    small_batches(docs)
    rows = docs.select(F.col(id_col).alias("doc_id"), utf8(text_col).alias("text"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, n = np.unique([votes(t) for t in sliced(batch.column(0))], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["votes", "n"])

    # One row for each combination of votes: 256 at most.
    counted = rows.select("text").mapInArrow(vote, "votes long, n long").groupBy("votes").agg(F.sum("n").alias("n")).toPandas()
    scorer = None
    total = int(counted["n"].sum())
    if total:
        # The driver trains on these texts.
        patterns = counted["votes"].to_numpy(np.int64)
        likely = dict(zip(patterns.tolist(), estimate(patterns, counted["n"].to_numpy(np.int64))))
        sample = _sample(rows, total, sample_docs, sample_bytes)
        scorer = Scorer.train(sample, np.array([likely[votes(t)] for t in sample]))
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = shared.value
        for batch in batches:
            found = np.array([scorer.score(t) if len(t) > 2 else 0.0 for t in sliced(batch.column(1))], float)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found), pa.array(found >= least)], ["doc_id", "score", "keep"]
            )

    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(score, f"doc_id {kind}, score double, keep boolean")
