"""Mixing documents of several sources to target weights.

Every source has a target number of words.  Its documents are put in a random
but repeatable order by a hash of their id and text and cut into blocks of equal parts
of the hash range.  A target above the source's size takes all blocks once or
more, and then the first part of the order again, up to the hash value at which
the target is met; that value is found by histograms of words over ever
smaller parts of the range, so no source is ever sorted or gathered.

The blocks drawn are dealt to output shards by a splitting tree: half of the
shards get half of the blocks, how many of each source being drawn from a
multivariate hypergeometric distribution, and so on down to single shards.
Every shard thus holds its exact share of blocks, mixed as by chance, no block
twice, and shuffles its own documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import stored

_BITS = 10  # hash bits decided by each histogram
_LEVELS = 4
_PARTS = 1 << _BITS
_RANGE = 1 << _BITS * _LEVELS
_WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: dict[str | None, int], weights: tuple[float, ...] = (1, 2, 3), max_repeats: float = 3) -> dict[str | None, float]:
    """Words to take from every source.

    Sources in code point order, NULL last, get the weights in turn and share
    the sum of all sizes.  A target stops at ``max_repeats`` times the source's
    size, and the excess is shared by the others until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    found: dict[str | None, float] = {}
    rest = float(sum(sizes.values()))
    while True:
        open_ = [s for s in order if s not in found]
        scale = rest / sum(weight[s] for s in open_) if open_ else 0
        above = [s for s in open_ if weight[s] * scale > max_repeats * sizes[s]]
        if not above:
            return found | {s: weight[s] * scale for s in open_}
        for s in above:
            found[s] = float(max_repeats * sizes[s])
            rest -= found[s]


def deal(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Split every source's ``quotas`` over ``shards``: a table of shards by sources."""
    if shards == 1:
        return quotas[None]
    left = shards // 2
    drawn = np.zeros_like(quotas)
    if quotas.sum():
        drawn = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.vstack([deal(drawn, left, rng), deal(quotas - drawn, shards - left, rng)])


@dataclass(frozen=True)
class Mix:
    """What to mix: columns, source weights, the most a document may repeat, and the words in an output shard.

    The number of shards grows with the words, and every source is cut into
    at least sixteen blocks a shard.  The default makes shards of about 25 MB;
    take larger ones for inputs of many terabytes.
    """

    id_col: str = "doc_id"
    text_col: str = "text"
    source_col: str = "source"
    weights: tuple[float, ...] = (1, 2, 3)
    max_repeats: int = 3
    shard_words: int = 4_000_000
    seed: int = 1

    def place(self) -> Column:
        """A document's place in its source's random order; ids may be missing or shared."""
        return F.pmod(F.xxhash64(F.lit(self.seed), F.col(self.id_col), F.col(self.text_col)), F.lit(_RANGE))


def _copies() -> Column:
    """How often a document is taken, given its place and its source's plan."""
    return F.col("repeats") + (F.col("place") < F.col("up_to")).cast("int")


@dataclass(frozen=True)
class Plan:
    """What a mix takes: ``doc_id, source, size, place`` of all documents, and a row for each source.

    A source's row says how often all its documents are taken, up to which
    place they are taken once more, and the output shard of every block.
    """

    sized: DataFrame
    sources: DataFrame
    shards: int
    block_bits: int  # a source has two to this power of blocks


def planned(docs: DataFrame, mix: Mix = Mix()) -> Plan:
    """The plan of a mix, for ``taken`` and ``mixed`` to share."""
    spark = docs.sparkSession
    sized = stored(
        docs.select(
            F.col(mix.id_col).alias("doc_id"),
            F.col(mix.source_col).cast("string").alias("source"),
            F.coalesce(F.regexp_count(F.col(mix.text_col), F.lit(_WORD)), F.lit(0)).cast("long").alias("size"),
            mix.place().alias("place"),
        ),
        "document-sizes",
    )
    sizes = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    target = targets(sizes, mix.weights, mix.max_repeats)
    repeats = {s: int(target[s] // n) if n else 0 for s, n in sizes.items()}
    missing = {s: target[s] - repeats[s] * n for s, n in sizes.items()}
    up_to = dict.fromkeys(sizes, 0)
    for level in reversed(range(_LEVELS)):
        if not sizes:
            break
        # Words in each part of the stretch in which the last, partial round ends.
        stretch = spark.createDataFrame(list(up_to.items()), "of string, up_to long")
        parts = (
            sized.join(stretch, F.col("source").eqNullSafe(F.col("of")))
            .where("place >= up_to")
            .select("source", "size", F.shiftright(F.col("place") - F.col("up_to"), _BITS * level).alias("part"))
            .where(F.col("part") < _PARTS)
            .groupBy("source", "part")
            .agg(F.sum("size").alias("words"))
        )
        words = {s: np.zeros(_PARTS, np.int64) for s in sizes}
        for r in parts.collect():
            words[r["source"]][r["part"]] = r["words"]
        for s, own in words.items():
            sums = np.cumsum(own)
            whole = int(np.searchsorted(sums, missing[s], side="right"))
            if whole:
                missing[s] -= float(sums[whole - 1])
            if level == 0 and whole < _PARTS and missing[s] * 2 > own[whole]:
                whole += 1  # one document more comes nearer to the target
            up_to[s] = min(_RANGE, up_to[s] + (whole << _BITS * level))
    order = list(sizes)
    shards = max(1, -(-sum(sizes.values()) // mix.shard_words))
    bits = max(_BITS, (16 * shards - 1).bit_length())
    blocks = [(repeats[s] << bits) + -(-(up_to[s] << bits) // _RANGE) for s in order]
    rng = np.random.default_rng(mix.seed)
    dealt = deal(np.array(blocks, np.int64), shards, rng)
    rows = [
        (s, sizes[s], target[s], repeats[s], up_to[s], rng.permutation(np.repeat(np.arange(shards), n)).tolist())
        for s, n in zip(order, dealt.T)
    ]
    schema = "of string, source_size long, target double, repeats int, up_to long, shards array<int>"
    return Plan(sized, spark.createDataFrame(rows, schema), shards, bits)


def taken(docs: DataFrame, mix: Mix = Mix(), plan: Plan | None = None) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies``: how often the mix takes each document.

    Sizes are words; NULL and empty texts have size 0.  A NULL source is a
    source of its own.  Documents with equal ids and texts are taken equally often.  An
    empty table gives an empty result.  The driver holds one row and a list of
    blocks for each source, so sources must be countable there.
    """
    plan = plan or planned(docs, mix)
    return plan.sized.join(plan.sources.drop("shards"), F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target", _copies().alias("copies")
    )


def mixed(docs: DataFrame, mix: Mix = Mix(), plan: Plan | None = None) -> DataFrame:
    """The mix itself: whole rows of ``docs``, each as often as ``taken`` says.

    Every output shard is a partition of its own, in random order.
    """
    plan = plan or planned(docs, mix)
    block = F.shiftright("place", _BITS * _LEVELS - plan.block_bits).cast("int")
    copies = F.when(
        _copies() > 0,
        F.transform(F.sequence(F.lit(0), _copies() - 1), lambda r: F.get(F.col("shards"), r * (1 << plan.block_bits) + block)),
    )
    rows = docs.select(
        F.struct("*").alias("doc"), F.col(mix.source_col).cast("string").alias("source"), mix.place().alias("place")
    )
    return (
        rows.join(plan.sources, F.col("source").eqNullSafe(F.col("of")))
        .select("doc", "place", F.posexplode(copies).alias("round", "shard"))
        .repartitionById(plan.shards, F.col("shard"))
        .sortWithinPartitions(F.xxhash64("round", "place"))
        .select("doc.*")
    )
