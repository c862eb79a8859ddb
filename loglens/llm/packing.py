"""Packing token sequences into as few training sequences as possible.

Only the number of pieces of each length matters to the plan, and there are at
most as many lengths as a sequence has tokens.  An index holds the sums of one,
two and three lengths that remain.  For the longest piece left, the gap it
leaves is looked up there; a combination that fills the gap exactly is used as
often as its lengths allow.  Where no combination fits, the longest
piece that fits goes in and the rest of the gap is looked up again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.common import shuffle_partitions, small_batches, stored, utf8
from loglens.llm.tokens import encoder


def cut(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = 4096, end_id: int = 1,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``doc_id, piece, start, length, ids``: every document's ids in pieces of at most ``max_tokens``.

    ``ids`` are little-endian unsigned 32-bit numbers; the document's end id
    is the last of its last piece.  NULL texts are empty: one piece of one id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer_file)
        for batch in batches:
            for part in range(0, batch.num_rows, 1000):
                doc, piece, start, length, ids = [], [], [], [], []
                for i, text in enumerate(batch.column(1).slice(part, 1000).to_pylist(), part):
                    own = np.append(words.encode(text), end_id).astype("<u4")
                    for k, at in enumerate(range(0, len(own), max_tokens)):
                        one = own[at : at + max_tokens]
                        doc.append(i), piece.append(k), start.append(at), length.append(len(one)), ids.append(one.tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    small_batches(docs)
    rows = docs.select(F.col(id_col).alias("doc_id"), utf8(text_col).alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids binary")


class _Lengths:
    """How many pieces of each length remain, with an index of the sums they can make.

    ``pairs[s]`` and ``triples[s]`` say how many sets of two and of three
    different remaining lengths sum to ``s``.  They are kept up to date when a
    length runs out or comes back, so a gap is looked up, not searched for.
    """

    def __init__(self, counts: dict[int, int], capacity: int) -> None:
        self.left = np.zeros(capacity + 1, np.int64)
        self.there, self.pairs, self.triples = (np.zeros(capacity + 1, np.int64) for _ in range(3))
        for length, n in counts.items():
            self.give(length, n)

    def give(self, length: int, n: int = 1) -> None:
        if n and not self.left[length]:
            rest = len(self.left) - length
            self.triples[length:] += self.pairs[:rest]
            self.pairs[length:] += self.there[:rest]
            self.there[length] = 1
        self.left[length] += n

    def take(self, length: int, n: int = 1) -> None:
        self.left[length] -= n
        if n and not self.left[length]:
            rest = len(self.left) - length
            self.there[length] = 0
            self.pairs[length:] -= self.there[:rest]
            self.triples[length:] -= self.pairs[:rest]

    def _two(self, total: int, used: int = 0) -> list[int]:
        """The two lengths that sum to ``total`` with the longest one, besides one piece of length ``used``."""
        if not self.pairs[total] and (total % 2 or self.left[total // 2] < 2):
            return []
        half = -(-total // 2)
        for longer in (half + np.flatnonzero(self.there[half:total] & self.there[total - half : 0 : -1]))[::-1].tolist():
            pair = [longer, total - longer]
            if all(self.left[x] >= pair.count(x) + (x == used) for x in pair):
                return pair
        return []

    def exactly(self, gap: int) -> list[int]:
        """One, two or three remaining pieces whose lengths sum to ``gap``, or none; longest first."""
        if self.left[gap]:
            return [gap]
        pair = self._two(gap)
        if pair:
            return pair
        twice = np.flatnonzero(self.left[: (gap + 1) // 2] > 1)
        if not self.triples[gap] and not self.there[gap - 2 * twice].any():
            return []
        third = -(-gap // 3)
        for first in (third + np.flatnonzero(self.there[third:gap]))[::-1].tolist():
            pair = self._two(gap - first, first)
            if pair:
                return [first, *pair]
        return []

    def longest(self, most: int) -> int:
        """The longest remaining length up to ``most``; 0 if there is none."""
        return int(np.flatnonzero(self.there[: most + 1])[-1]) if self.there[: most + 1].any() else 0


def _fill(lengths: _Lengths, longest: int) -> list[int]:
    """The lengths that share a sequence with ``longest``, itself first; ``lengths`` stays as it is."""
    members, gap = [longest], len(lengths.left) - 1 - longest
    lengths.take(longest)
    while gap:
        more = lengths.exactly(gap) or [lengths.longest(gap)]
        if not more[0]:
            break
        for x in more:
            lengths.take(x)
        members += more
        gap -= sum(more)
    for x in members:
        lengths.give(x)
    return members


def plan(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """``length, first, sequence, offset``: where the pieces of each length go.

    The pieces of a length are numbered from 0; from number ``first`` up to the
    next row's, they go to consecutive sequences from ``sequence`` on, at ``offset``.
    """
    lengths = _Lengths(counts, capacity)
    total = lengths.left.copy()
    rows, sequence = [], 0
    while longest := lengths.longest(capacity):
        members = _fill(lengths, longest)
        times = min(int(lengths.left[x]) // n for x, n in Counter(members).items())
        offset = 0
        for x in members:
            rows.append((x, int(total[x] - lengths.left[x]), sequence, offset))
            lengths.take(x, times)
            offset += x
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset"]).sort_values(["length", "first"])


def pack(pieces: DataFrame, keys: list[str], capacity: int = 4096, length_col: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: a place in a sequence of ``capacity`` for each.

    ``keys`` name the columns that order pieces of equal length; rows that
    agree in them may change places.  Lengths over ``capacity`` are an error;
    a piece with NULL length or none gets NULL for both.  Existing columns
    with the two names are replaced, all others kept.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"), "pieces")
    names = pieces.columns
    spread = 4 * shuffle_partitions(pieces)
    rows = pieces.select(
        F.struct(*names).alias("piece"),
        F.greatest(F.coalesce(F.col(length_col), F.lit(0)), F.lit(0)).cast("long").alias("length"),
        F.pmod(F.xxhash64(*keys), F.lit(spread)).alias("part"),
    )
    # A length may be that of a third of all pieces, so its pieces are numbered in parts.
    parts = rows.groupBy("length", "part").agg(F.count("*").alias("n")).checkpoint()
    counts = {r["length"]: r["n"] for r in parts.where("length > 0").groupBy("length").agg(F.sum("n").alias("n")).collect()}
    if counts and max(counts) > capacity:
        raise ValueError(f"a piece of {max(counts)} does not fit a sequence of {capacity}")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    places = plan(counts, capacity)
    starts = places["length"].to_numpy(np.int64) << 44 | places["first"].to_numpy(np.int64)
    shared = pieces.sparkSession.sparkContext.broadcast(
        (starts, places["first"].to_numpy(np.int64), places["sequence"].to_numpy(np.int64), places["offset"].to_numpy(np.int64))
    )

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        starts, first, sequence, offset = shared.value
        at = np.searchsorted(starts, length.to_numpy(np.int64) << 44 | number.to_numpy(np.int64), side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + number.to_numpy() - first[at], "offset": offset[at]})

    within = Window.partitionBy("length", "part").orderBy(*[F.col("piece")[k] for k in keys])
    numbered = rows.withColumn("within", F.row_number().over(within) - 1).join(parts, ["length", "part"])
    placed = numbered.where("length > 0").withColumn("place", place("length", F.col("before") + F.col("within")))
    out = placed.select("piece.*", "place.sequence_id", "place.offset")
    none = rows.where("length = 0").select("piece.*", F.lit(None).cast("long"), F.lit(None).cast("long"))
    return out.union(none)
