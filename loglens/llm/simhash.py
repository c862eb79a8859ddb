"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

A document's fingerprint is the bitwise majority of the hashes of its word
shingles.  Fingerprints that differ in few bits are found by walking a binary
trie against itself: two nodes are compared together, each level adds the
differing bit, and a pair of nodes is left as soon as it exceeds the budget.

To spread the walk over a cluster, the 64 bits are cut into more blocks than
bits may differ.  Whatever two linked fingerprints differ in, some blocks
agree, so for every choice of agreeing blocks the trie splits into
independent subtrees, one for each value of these blocks.  The number of
blocks grows with the number of distinct fingerprints and keeps subtrees small.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import local_components, sliced, small_batches, utf8
from loglens.operators.graph import connected_components
from loglens.session import ensure_checkpoint_dir

_SEED = 42
_SUBTREE = 256  # fingerprints a subtree should hold on average, at most
_PAIRS = 1 << 19  # node pairs expanded together
_ROWS = 1 << 17  # fingerprints walked together, when their subtrees allow


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """The unsigned 64-bit SimHash of a text, 0 when it has no words.

    Words are runs without ASCII white space, A-Z in lower case; shingles are
    consecutive words joined by a space, repeats included, and a text with
    fewer words is one shingle.  A bit is set if over half the hashes set it.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    n = max(1, len(words) - shingle_words + 1)
    if n == 1:
        return xxhash.xxh64_intdigest(joined, _SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[i:j], _SEED) for i, j in zip(starts[:n].tolist(), ends[-n:].tolist())), np.uint64, n
    )
    ones = np.zeros(64, np.int64)
    for part in range(0, n, 1 << 16):
        octets = hashes[part : part + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """``doc_id, fp``: one row per document; ``fp`` holds the 64 bits as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t, shingle_words) for t in sliced(batch.column(1))]
            fp = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), fp], ["doc_id", "fp"])

    small_batches(docs)
    rows = docs.select(F.col(id_col).alias("doc_id"), utf8(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema[0].dataType.simpleString()}, fp long")


def _agreeing_masks(count: int, max_bits: int) -> list[int]:
    """Bit masks of the blocks that must agree, one for each choice of them."""
    blocks = max_bits + 1
    while True:
        edges = [round(64 * i / blocks) for i in range(blocks + 1)]
        kept = 64 * (blocks - max_bits) // blocks
        if count >> kept <= _SUBTREE or blocks >= max_bits + 5:
            break
        blocks += 1
    spans = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    return [sum(c) for c in combinations(spans, blocks - max_bits)]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def fingerprint_links(fps: DataFrame, max_bits: int = 4) -> DataFrame:
    """``a, b``: links that connect all distinct ``fp`` within ``max_bits`` of each other.

    Not every close pair is returned, but whatever close pairs connect, these
    links connect, and each link is a chain of close pairs.
    """
    masks = _agreeing_masks(fps.count(), max_bits)
    subtrees = fps.select(
        "fp",
        F.explode(
            F.array(*[
                F.struct(F.lit(i).alias("choice"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("block"))
                for i, m in enumerate(masks)
            ])
        ).alias("s"),
    ).select("s.choice", "s.block", "fp")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        size = 0

        def links(rows: np.ndarray) -> pa.RecordBatch:
            fp = rows[2].view(np.uint64)
            new = np.any(rows[:2, 1:] != rows[:2, :-1], axis=0)
            starts = np.concatenate(([0], np.flatnonzero(new) + 1))
            root = trie_components(fp, starts, max_bits)
            linked = np.flatnonzero(root != np.arange(len(root)))
            return pa.RecordBatch.from_arrays(
                [pa.array(rows[2][linked]), pa.array(rows[2][root[linked]])], ["a", "b"]
            )

        for batch in batches:
            held.append(np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns]))
            size += batch.num_rows
            if size < _ROWS:
                continue
            rows = np.concatenate(held, axis=1)
            earlier = np.flatnonzero(np.any(rows[:2] != rows[:2, -1:], axis=0))
            last = int(earlier[-1]) + 1 if len(earlier) else 0  # the last subtree may go on
            held, size = [rows[:, last:]], rows.shape[1] - last
            if last:
                yield links(rows[:, :last])
        if held and sum(h.shape[1] for h in held):
            yield links(np.concatenate(held, axis=1))

    unsigned = F.col("fp").bitwiseXOR(F.lit(-(1 << 63)))
    return subtrees.repartition("choice", "block").sortWithinPartitions("choice", "block", unsigned).mapInArrow(
        run, "a long, b long"
    )


def trie_components(fp: np.ndarray, starts: np.ndarray, max_bits: int) -> np.ndarray:
    """Walk sorted tries against themselves; for each fingerprint the first one it is connected to.

    ``fp`` holds unsigned fingerprints, ascending within each trie; ``starts``
    are the tries' first positions.  Node pairs whose fingerprints are already
    known to be connected are not expanded, so a dense cluster costs little
    more than its size.
    """
    n = len(fp)
    sizes = np.diff(np.append(starts, n))
    trie = np.repeat(np.arange(len(starts)), sizes)
    near = np.flatnonzero((trie[1:] == trie[:-1]) & (np.bitwise_count(fp[1:] ^ fp[:-1]) <= max_bits))
    bits = np.unpackbits(fp.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
    middle = np.packbits(ones * 2 > sizes[:, None], axis=1, bitorder="little").view(np.uint64).ravel()
    away = np.bitwise_count(fp ^ middle[trie]).astype(np.int64)
    pivot = np.minimum.reduceat(away * n + np.arange(n), starts) % n
    close = np.flatnonzero(np.bitwise_count(fp ^ fp[pivot[trie]]) <= max_bits)
    left, right = [near, close], [near + 1, pivot[trie[close]]]

    label = local_components(n, np.concatenate(left), np.concatenate(right))
    changes = np.concatenate(([0], np.cumsum(label[1:] != label[:-1])))
    ones_before: dict[int, np.ndarray] = {}
    many = sizes > 1
    lo, hi = starts[many], (starts + sizes)[many]
    work = [(63, lo, hi, lo, hi, np.zeros(len(lo), np.int8))]
    while work:
        bit, al, ah, bl, bh, apart = work.pop()
        known = (changes[ah - 1] == changes[al]) & (changes[bh - 1] == changes[bl]) & (label[al] == label[bl])
        single = (ah - al == 1) & (bh - bl == 1)
        hit = single & ~known
        i, j = al[hit], bl[hit]
        ok = np.bitwise_count(fp[i] ^ fp[j]) <= max_bits
        left.append(i[ok])
        right.append(j[ok])
        open_ = ~(known | single)
        al, ah, bl, bh, apart = (x[open_] for x in (al, ah, bl, bh, apart))
        if not len(al) or bit < 0:
            continue
        if len(al) > _PAIRS:
            half = len(al) // 2
            work += [(bit, *(x[:half] for x in (al, ah, bl, bh, apart))), (bit, *(x[half:] for x in (al, ah, bl, bh, apart)))]
            continue
        if bit not in ones_before:
            ones_before[bit] = np.concatenate(([0], np.cumsum((fp >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)))
        c = ones_before[bit]
        am, bm = ah - (c[ah] - c[al]), bh - (c[bh] - c[bl])  # where the ones begin
        cross = (al != bl).nonzero()[0]
        parts = [
            (al, am, bl, bm, apart),
            (am, ah, bm, bh, apart),
            (al, am, bm, bh, apart + 1),
            (am[cross], ah[cross], bl[cross], bm[cross], apart[cross] + 1),
        ]
        al, ah, bl, bh, apart = (np.concatenate(x) for x in zip(*parts))
        keep = (ah > al) & (bh > bl) & (apart <= max_bits)
        work.append((bit - 1, *(x[keep] for x in (al, ah, bl, bh, apart))))
    return local_components(n, np.concatenate(left), np.concatenate(right))


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_bits: int = 4,
) -> DataFrame:
    """``doc_id, fp, component_id``: documents grouped by close fingerprints.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits, the document's own included.  Texts that are
    NULL, empty or only white space have fingerprint 0 and link like any
    other.  Equal rows give equal result rows; an id occurring twice keeps
    both rows.  A NULL id stays NULL and never names a group that has another.
    An empty table gives an empty result; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    texts = found.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(fingerprint_links(texts.select("fp"), max_bits))
    texts = texts.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp")
    )
    names = texts.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return found.join(texts.join(names, "component").select("fp", "component_id"), "fp").select(
        "doc_id", "fp", "component_id"
    )
