"""How far the sources of each language diverge in the words they use.

Terms are counted once per language and source.  Every source then keeps, for
each count, the set of terms it uses that often, as bits.  Of two sources, the
bits that such sets share say how many terms have any two counts, and the
divergence of a term depends on nothing but these counts.  Terms that a source
lacks are those left over by all its sets.

All arithmetic is exact, on whole numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.common import small_batches, stored, utf8

_SCALE = 1_000_000_000
#: Bytes of terms to themselves with A-Z lower-cased, all others to a space.
_TERMS = bytes(c | 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
_PIECE = 1 << 22  # bytes of text split at once
_KEPT = 1 << 18  # different terms counted before they are handed on
_CELLS = 100_000  # counts that one task compares at a time
_PAIRS = 1 << 20  # pairs of sets compared at once


def _divergence(p, q):
    """Of two smoothed shares, as whole numbers."""
    return (p - q) * (p - q) // (p + q)


def _term_counts(rows: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: partial counts of occurrences and of documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, tuple[Counter, Counter]] = {}

        def emit() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, docs) in found.items():
                terms = pa.array(list(n), pa.binary()).cast(pa.string())
                group = [pa.array([x] * len(n), pa.string()) for x in (lang, source)]
                counts = [pa.array(list(n.values()), pa.int64()), pa.array([docs[t] for t in n], pa.int64())]
                yield pa.RecordBatch.from_arrays([*group, terms, *counts], ["lang", "source", "term", "n", "docs"])
            found.clear()

        for batch in batches:
            groups = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            for row, group in enumerate(groups):
                n, docs = found.setdefault(group, (Counter(), Counter()))
                text = batch.column(2)[row].as_py().translate(_TERMS)
                own, start = set(), 0
                while start < len(text):
                    end = text.find(b" ", start + _PIECE)
                    words = text[start : end if end >= 0 else len(text)].split()
                    n.update(words)
                    own.update(words)
                    start = end if end >= 0 else len(text)
                docs.update(own)
            if sum(len(n) for n, _ in found.values()) > _KEPT:
                yield from emit()
        yield from emit()

    return rows.mapInArrow(count, "lang string, source string, term string, n long, docs long")


def _share(n: Column | str, total: str, terms: str) -> Column:
    """1 + floor(1e9 (n + 2) / (total + 2 terms)), without overflow."""
    over = (F.col(n) if isinstance(n, str) else n).cast("decimal(19,0)") + 2
    under = F.col(total).cast("decimal(19,0)") + F.col(terms).cast("decimal(19,0)") * 2
    return F.call_function("div", over * F.lit(_SCALE).cast("decimal(10,0)"), under) + 1


def _block_values(table: pa.Table) -> pa.Table:
    """Summed divergence of every two sources over the terms of one block.

    The table has a row for each source, term and count above 0, and one with
    count 0 for each source of the language.
    """
    lang = table["lang"][0].as_py()
    names, source = np.unique(table["source"].to_numpy().astype(object), return_inverse=True)
    at, n, p = (table[c].to_numpy() for c in ("position", "n", "p"))
    absent = np.zeros(len(names), np.int64)
    absent[source[n == 0]] = p[n == 0]
    source, at, n, p = (x[n > 0] for x in (source, at, n, p))
    words = int(at.max()) // 64 + 1
    used = np.zeros(words, np.uint64)
    np.bitwise_or.at(used, at // 64, np.uint64(1) << (at % 64).astype(np.uint64))

    # One set of terms for each word of 64 terms, source and count.
    order = np.lexsort((n, source, at // 64))
    word, source, n, p = (at // 64)[order], source[order], n[order], p[order]
    bit = np.uint64(1) << (at[order] % 64).astype(np.uint64)
    first = np.flatnonzero(np.r_[True, (np.diff(word) != 0) | (np.diff(source) != 0) | (np.diff(n) != 0)])
    bits, word, source, p = np.bitwise_or.reduceat(bit, first), word[first], source[first], p[first]
    # Terms a source lacks: the complement of all its sets.
    rest = np.repeat(used[:, None], len(names), 1)
    np.bitwise_and.at(rest, (word, source), ~bits)
    w, s = np.nonzero(rest)
    bits, word, source, p = np.r_[bits, rest[w, s]], np.r_[word, w], np.r_[source, s], np.r_[p, absent[s]]

    order = np.lexsort((source, word))
    bits, word, source, p = bits[order], word[order], source[order], p[order]
    key = word * len(names) + source
    begin, end = np.searchsorted(key, key, "right"), np.searchsorted(word, word, "right")
    partners = end - begin  # sets of later sources over the same terms
    sums = np.zeros(len(names) ** 2, np.int64)
    done = np.r_[0, np.cumsum(partners)]
    row = 0
    while row < len(bits):
        stop = max(row + 1, int(np.searchsorted(done, done[row] + _PAIRS, "right")) - 1)
        a = np.repeat(np.arange(row, stop), partners[row:stop])
        b = np.arange(len(a)) - np.repeat(done[row:stop] - done[row], partners[row:stop]) + begin[a]
        joint = np.bitwise_count(bits[a] & bits[b]).astype(np.int64)
        some = joint > 0
        a, b, joint = a[some], b[some], joint[some]
        np.add.at(sums, source[a] * len(names) + source[b], joint * _divergence(p[a], p[b]))
        row = stop
    one, other = np.triu_indices(len(names), 1)
    return pa.table({
        "lang": pa.array([lang] * len(one), pa.string()),
        "source": pa.array(names[one], pa.string()),
        "item": pa.array(names[other], pa.string()),
        "value": pa.array(sums[one * len(names) + other]),
    })


def audit(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    least_docs: int = 10,
    top_terms: int = 10,
) -> DataFrame:
    """``lang, source, part, item, value, rank``: which sources differ, and in which terms.

    A term is a run of ASCII letters and of characters beyond ASCII, with A-Z
    lower-cased.  Each language keeps the terms in at least ``least_docs`` of its
    documents.  Part ``pair`` compares a source with every other of its language
    over all these terms, part ``term`` gives the ``top_terms`` terms that a source
    uses more than its language does.  Ranks go by value, largest first, then by
    item.  NULL texts, languages and sources read as empty; repeated rows count
    each time; no documents give no rows.  Other columns are ignored.
    """
    small_batches(docs)
    lang, source = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (lang_col, source_col))
    rows = docs.select(lang.alias("lang"), source.alias("source"), utf8(text_col).alias("text"))
    of_term = Window.partitionBy("lang", "term")
    # One shuffle by language and term serves the counts and both sums.
    counts = (
        _term_counts(rows).repartition("lang", "term").groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .withColumns({"in_docs": F.sum("docs").over(of_term), "in_lang": F.sum("n").over(of_term)})
        .withColumn("first", F.row_number().over(of_term.orderBy("source")) == 1)
        .where(F.col("in_docs") >= least_docs)
    )
    counts = stored(counts.select("lang", "source", "term", "n", "in_lang", "first"), "term-counts")
    groups = stored(
        rows.select("lang", "source").distinct()
        .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(
            counts.groupBy("lang").agg(
                F.sum("n").alias("lang_total"), F.count_if("first").alias("terms"), F.count("*").alias("cells")
            ), "lang", "left",
        ).na.fill(0),
        "term-groups",
    )
    known = counts.join(groups, ["lang", "source"])
    shares = known.withColumns({"p": _share("n", "total", "terms"), "q": _share("in_lang", "lang_total", "terms")})

    best = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    by_term = (
        shares.where("p > q")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_terms)
    )

    blocks = F.ceil(F.col("cells") / _CELLS)
    block = F.pmod(F.xxhash64("term"), blocks).alias("block")
    # Terms of like frequency share a word of bits, so that it has few counts.
    position = F.dense_rank().over(Window.partitionBy("lang", "block").orderBy(F.col("in_lang").desc(), "term")) - 1
    cells = shares.select("lang", "source", "term", "in_lang", "n", "p", block).withColumn("position", position)
    lacking = groups.where("cells > 0").select(
        "lang", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"), "source",
        F.lit(0).cast("long").alias("position"), F.lit(0).cast("long").alias("n"),
        _share(F.lit(0), "total", "terms").alias("p"),
    )
    columns = ["lang", "block", "source", "position", "n", "p"]
    halves = (
        cells.select(*columns).union(lacking.select(*columns)).groupBy("lang", "block")
        .applyInArrow(_block_values, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    )
    both = halves.select("lang", F.explode(F.array(
        F.struct("source", "item", "value"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"), "value")
    )).alias("x")).select("lang", "x.*")
    # Languages without kept terms have pairs too, all with value 0.
    silent = groups.where("cells = 0").select("lang", "source")
    both = both.union(
        silent.join(silent.withColumnRenamed("source", "item"), "lang").where("source != item")
        .select("lang", "source", "item", F.lit(0).cast("long"))
    )
    by_source = both.select("lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", F.row_number().over(best))
    return by_source.union(by_term)
