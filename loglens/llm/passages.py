"""Removing passages that occur more than once, word for word.

A window is a fixed number of consecutive words of one document.  Every word
in a window that also starts anywhere else is removed, all occurrences alike.

First, recurring passages are confirmed.  Comparing all windows would shuffle a
row for every word, so each window is represented by its anchor, the smallest
hash of the eight-word phrases in it.  Equal windows have equal anchors, and
neighbouring windows mostly share one, so a document becomes a few spans of
windows with a common anchor.  Spans whose anchor occurs nowhere else are
unique.  Of the others, spans that occur as a whole more than once repeat in
all their windows; the rest, mostly at the ends of repeated passages, are
compared window by window.

Then every occurrence is located.  Documents are dealt into shards of a few
megabytes.  A shard compiles the confirmed passages whose anchors its documents
hold into one Aho-Corasick automaton and streams its documents through it.  So
no automaton grows with the corpus, and no document is read by two of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress, repeat

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

from loglens.llm.common import sliced, small_batches, stored

_PHRASE = 8  # words whose hashes are compared to find an anchor
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MOST = 62  # windows in a span; one bit each in a long
_SHARD_BYTES = 2 << 20  # of text that shares an automaton
_COPIES = 10_000  # of one row made at a time


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _rolling(h: np.ndarray, words: int) -> np.ndarray:
    """A hash of every run of ``words`` consecutive entries."""
    n = len(h) - words + 1
    out = np.zeros(n, np.uint64)
    for i in range(words):
        out = out * _FACTOR + h[i : n + i]
    return _mixed(out)


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers ``first[i]`` to ``first[i] + count[i] - 1`` for every i, one after the other."""
    return np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)


def _spans(words: list[bytes], lengths: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Spans of documents whose words follow each other; none is shorter than a window.

    Anchor, content hash, number of the document, first window, windows, and
    whether two of them may be equal.
    """
    h = _word_hashes(words)
    phrases = _rolling(h, _PHRASE)
    reach = window - _PHRASE + 1  # phrases in a window
    least, width = phrases, 1
    while width < reach:
        step = min(width, reach - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    begin, windows = np.cumsum(lengths) - lengths, lengths - window + 1
    change = np.concatenate(([True], least[1:] != least[:-1]))
    change[begin] = True
    inside = _ranges(begin, windows)
    first = inside[change[inside]]
    doc = np.searchsorted(begin, first, "right") - 1
    last = begin[doc] + windows[doc]
    count = np.minimum(np.append(first[1:], last[-1]), last) - first
    # None holds more windows than a mask has bits.
    parts = -(-count // _MOST)
    part = _ranges(np.zeros_like(parts), parts) * _MOST
    first, count, doc = np.repeat(first, parts) + part, np.minimum(np.repeat(count, parts) - part, _MOST), np.repeat(doc, parts)
    # Word hashes times powers of an odd factor; dividing by the power at the start makes the sum depend on content only.
    powers = np.full(len(h), _FACTOR)
    back = np.full(len(h), _INVERSE)
    powers[0] = back[0] = 1
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_mixed(h) * np.cumprod(powers))))
    content = _mixed((sums[first + count + window - 1] - sums[first]) * np.cumprod(back)[first] + count.astype(np.uint64))
    # Equal windows in one span need a phrase that comes again within the span's length.
    order = np.argsort(phrases, kind="stable")
    again = (phrases[order[1:]] == phrases[order[:-1]]) & (np.diff(order) < _MOST + reach)
    near = np.zeros(len(phrases) + 1, np.int64)
    near[order[:-1][again] + 1] = 1
    near = np.cumsum(near)
    return least[first], content, doc, first - begin[doc], count, near[first + count + reach - 1] > near[first]


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _find_spans(texts: DataFrame, window: int) -> DataFrame:
    """``anchor, content, doc, first, windows, loops`` of every document in ``doc, text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 300):
                rows = batch.slice(start, 300)
                texts = [t.split() for t in rows.column(1).to_pylist()]
                lengths = np.array([len(t) for t in texts])
                long = lengths >= window
                if long.any():
                    words = [w for t in texts if len(t) >= window for w in t]
                    anchor, content, own, first, count, loops = _spans(words, lengths[long], window)
                    yield pa.RecordBatch.from_arrays(
                        [_signed(anchor), _signed(content), pa.array(rows.column(0).to_numpy()[long][own]),
                         pa.array(first.astype(np.int32)), pa.array(count.astype(np.int8)), pa.array(loops)],
                        ["anchor", "content", "doc", "first", "windows", "loops"],
                    )

    return texts.mapInArrow(run, "anchor long, content long, doc long, first int, windows byte, loops boolean")


def _span_words(texts: DataFrame, kinds: DataFrame, window: int) -> DataFrame:
    """``anchor, content, times, differs, windows, words``: the words of one span of each kind, joined by spaces."""
    kept = ["anchor", "content", "times", "differs", "windows"]
    wanted = kinds.select("*", "one.*").groupBy("doc").agg(F.collect_list(F.struct(*kept, "first")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, spans in zip(sliced(batch.column(0)), batch.column(1)):
                words, own = text.split(), spans.values
                edges = zip(own.field("first").to_pylist(), own.field("windows").to_pylist())
                cut = [b" ".join(words[a : a + n + window - 1]) for a, n in edges]
                yield pa.RecordBatch.from_arrays(
                    [*map(own.field, kept), pa.array(cut, pa.binary())], [*kept, "words"]
                )

    return texts.join(wanted, "doc").select("text", "spans").mapInArrow(
        run, "anchor long, content long, times long, differs boolean, windows byte, words binary"
    )


def _compared_windows(spans: DataFrame, window: int) -> DataFrame:
    """``anchor, content, at, hash, times``: every window of the given spans."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 5000):
                rows = batch.slice(start, 5000)
                hashes = _rolling(_word_hashes(b" ".join(rows.column(3).to_pylist()).split()), window)
                windows = rows.column(4).to_numpy().astype(np.int64)
                own = np.repeat(np.arange(len(windows)), windows)
                at = _ranges(np.zeros_like(windows), windows)
                lengths = windows + window - 1
                hashes = hashes[_ranges(np.cumsum(lengths) - lengths, windows)]
                anchor, content, times = (rows.column(i).take(pa.array(own)) for i in range(3))
                yield pa.RecordBatch.from_arrays(
                    [anchor, content, pa.array(at.astype(np.int8)), _signed(hashes), times],
                    ["anchor", "content", "at", "hash", "times"],
                )

    return spans.select("anchor", "content", "times", "words", "windows").mapInArrow(
        run, "anchor long, content long, at byte, hash long, times long"
    )


def _confirmed(texts: DataFrame, found: DataFrame, window: int) -> DataFrame:
    """``anchor, content, words, mask``: kinds of spans with windows that occur more than once.

    Bit i of ``mask`` says that the window starting at the i-th of ``words`` does.
    """
    kinds = stored(
        found.groupBy("anchor", "content").agg(
            F.count("*").alias("times"), F.max("loops").alias("loops"), F.min(F.struct("doc", "first", "windows")).alias("one")
        ),
        "span-kinds",
    )
    differing = kinds.groupBy("anchor").agg(F.count("*").alias("n"), F.max("loops").alias("any_loops")).where("n > 1 OR any_loops")
    # Kinds that are alone with their anchor and occur once repeat nowhere.
    kinds = kinds.join(differing.select("anchor", F.lit(True).alias("differs")), "anchor", "left").where("times > 1 OR differs")
    spans = stored(_span_words(texts, kinds, window), "span-words")
    compared = stored(_compared_windows(spans.where("differs"), window), "compared-windows")
    repeated = compared.groupBy("anchor", "hash").agg(F.sum("times").alias("n")).where("n > 1").select("anchor", "hash")
    partly = (
        compared.join(repeated, ["anchor", "hash"])
        .groupBy("anchor", "content")
        .agg(F.bit_or(F.expr("shiftleft(1L, at)")).alias("part"))
    )
    whole = F.expr("shiftleft(1L, windows) - 1")
    return (
        spans.join(partly, ["anchor", "content"], "left")
        .select("anchor", "content", "words", F.when(F.col("times") > 1, whole).otherwise(F.col("part")).alias("mask"))
        .where("mask IS NOT NULL")
    )


class PassageAutomaton:
    """Finds given passages in texts, word by word.

    The automaton reads letters.  A word is written as two of them, the first
    from another alphabet than the second, so matches begin and end at words.
    """

    def __init__(self, passages: Iterable[list[bytes]]):
        class Letters(dict):
            def __missing__(self, word: bytes) -> str:
                n = len(self)
                self[word] = letters = chr(n & 255) + chr(256 + (n >> 8))
                return letters

        self._letters = Letters()
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for words in passages:
            self._automaton.add_word("".join(map(self._letters.__getitem__, words)))
        self._automaton.make_automaton()

    def covered(self, words: list[bytes]) -> np.ndarray:
        """Which words the passages cover."""
        letters = "".join(map(self._letters.get, words, repeat(chr(0x10FFFF) * 2)))
        steps = np.zeros(len(words) + 1, np.int64)
        for last, length in self._automaton.iter(letters):
            end = (last + 1) // 2
            steps[end - length // 2] += 1
            steps[end] -= 1
        return np.cumsum(steps[:-1]) > 0


def repeated_passages(texts: DataFrame, window: int = 35) -> tuple[DataFrame, DataFrame]:
    """Spans of the documents (``doc, anchor, content``), and which kinds of them hold recurring passages.

    ``texts`` has ``doc long, text binary``; rows with one ``doc`` hold one
    text.  For the second table see ``_confirmed``.
    """
    found = stored(_find_spans(texts, window), "spans")
    recurring = found.groupBy("anchor").agg(F.count("*").alias("n"), F.max("loops").alias("any_loops")).where("n > 1 OR any_loops")
    found = stored(found.join(recurring.select("anchor"), "anchor"), "recurring-spans")
    return found, stored(_confirmed(texts.dropDuplicates(["doc"]), found, window), "passages")


def _recurring(needed: pa.Table, window: int) -> Iterator[list[bytes]]:
    """The recurring windows in ``words, mask``, neighbouring ones as one passage."""
    for words, mask in zip(needed["words"].to_pylist(), needed["mask"].to_pylist()):
        own = words.split()
        if mask == (1 << len(own) - window + 1) - 1:
            yield own
        else:
            steps = np.diff(np.concatenate(([0], mask >> np.arange(_MOST) & 1, [0])))
            for a, b in zip(np.flatnonzero(steps > 0).tolist(), np.flatnonzero(steps < 0).tolist()):
                yield own[a : b + window - 1]


def remove_repeated(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", window: int = 35) -> DataFrame:
    """``docs`` without its repeated passages, and with ``n_words`` and ``n_removed``.

    Words are runs without ASCII white space, unchanged.  A text that loses
    words is what is left, joined by single spaces; other texts stay as they
    are.  NULL texts have no words and stay NULL.  Every row is a document, so
    repeated rows repeat each other.  Columns with the two new names are replaced.
    """
    small_batches(docs)
    kept = docs.drop("n_words", "n_removed")
    # Rows are compared and hashed whole, which Spark does not do with maps; their entries stand in for them.
    maps = [f.name for f in kept.schema if isinstance(f.dataType, MapType)]
    kept = kept.withColumns({c: F.map_entries(c) for c in maps})
    text = F.col("row")[text_col]
    doc = F.xxhash64(F.col("row")[id_col], F.coalesce(text, F.lit("")), "row").alias("doc")
    rows = kept.select(F.struct("*").alias("row"))
    texts = rows.select(doc, F.coalesce(text.cast("binary"), F.lit(b"")).alias("text"))
    found, passages = repeated_passages(texts, window)

    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard = F.expr(f"pmod(doc, {size // _SHARD_BYTES + 1})").alias("shard")
    needed = found.select(shard, "anchor", "content").distinct().join(passages, ["anchor", "content"])
    # Rows that are equal in all columns go through as one, so that no shard has to hold more than its share.
    dealt = rows.select("row", doc).select(shard, "row").repartition("shard")
    shards = dealt.groupBy("shard", "row").agg(F.count("*").alias("copies"))
    place = kept.columns.index(text_col)

    def run(docs: pa.Table, needed: pa.Table) -> pa.Table:
        automaton = PassageAutomaton(_recurring(needed, window)) if needed.num_rows and docs.num_rows else None
        left, n_words, n_removed = [], [], []
        for text in pc.struct_field(docs["row"], [place]).cast(pa.binary()).to_pylist():
            words = (text or b"").split()
            gone = automaton.covered(words) if automaton else np.zeros(len(words), bool)
            n_words.append(len(words))
            n_removed.append(int(gone.sum()))
            # Only changed texts are sent back beside their rows.
            left.append(b" ".join(compress(words, (~gone).tolist())) if n_removed[-1] else None)
        return pa.table(
            [docs["row"], docs["copies"], pa.array(left, pa.binary()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
            ["row", "copies", "left", "n_words", "n_removed"],
        )

    schema = StructType([shards.schema["row"], shards.schema["copies"]])
    schema = schema.add("left", "binary").add("n_words", "long").add("n_removed", "long")
    done = shards.groupBy("shard").cogroup(needed.select("shard", "words", "mask").groupBy("shard")).applyInArrow(run, schema)
    # Copies come back in two steps, as one array could not hold any number of them.
    done = done.withColumn("from", F.explode(F.expr(f"sequence(1, copies, {_COPIES})")))
    done = done.withColumn("copy", F.explode(F.expr(f"sequence(from, least(from + {_COPIES - 1}, copies))")))
    changed = F.coalesce(F.col("left").cast("string"), text).alias(text_col)
    own = {c: F.map_from_entries(F.col("row")[c]) if c in maps else F.col("row")[c] for c in kept.columns}
    return done.select(*[changed if c == text_col else column.alias(c) for c, column in own.items()], "n_words", "n_removed")
