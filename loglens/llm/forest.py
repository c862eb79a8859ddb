"""Near-duplicate vectors with a forest of random-projection trees.

Each tree splits the vectors of one label by random directions at the median,
again and again; vectors close to a split go to both sides, so close pairs
seldom part, and what one tree parts another keeps together.  Vectors are
compared only within leaves.  A pair that shares several leaves counts in the
first of them alone, which each leaf can tell from the leaf numbers of the two
vectors, so neighbours are counted exactly without a list of all pairs.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import local_components
from loglens.operators.graph import connected_components
from loglens.session import ensure_checkpoint_dir

_PLACES = "array<struct<leaf: long, rows: long, unfinished: boolean>>"
_LEAST_SAMPLE = 32  # fewer vectors tell too little about where to split


@dataclass
class Node:
    """A split with two sides, or a leaf with its number and about how many vectors it holds."""

    direction: np.ndarray | None = None
    middle: float = 0.0
    sides: tuple[Node, Node] | None = None
    leaf: int = 0
    rows: int = 0
    unfinished: bool = False


def _number(rng: np.random.Generator) -> int:
    """A leaf's number.  Should two leaves ever draw the same one, they are compared together."""
    return int(rng.integers(1, 1 << 62))


@dataclass
class Shape:
    """How trees are built: vectors in a leaf and in a block, and the greatest distance of a link."""

    leaf_rows: int
    block_rows: int
    least: float

    def margin(self, dims: int) -> float:
        """How near to a split vectors go to both sides.

        Along a random direction, vectors as far apart as a link allows differ
        by about twice this much.  Of such pairs a split parts one in forty, so
        a tree may part some, but hardly ever all trees the same one.
        """
        return np.sqrt((2 - 2 * self.least) / dims) / 2

    def grow(self, sample: np.ndarray, scale: float, rng: np.random.Generator) -> Node:
        """A tree over unit vectors; each stands for ``scale`` vectors of the whole.

        A node stays a leaf if so many of its vectors would go to both sides
        that the halves take more comparisons than the whole: no split can part
        a dense cluster without losing pairs.  Such a leaf may be large and is
        compared in blocks.  A large leaf with too small a sample is
        unfinished: it is split again from a sample of its own.
        """
        rows = round(len(sample) * scale)
        if rows > self.leaf_rows and len(sample) > _LEAST_SAMPLE:
            direction = rng.normal(size=sample.shape[1])
            direction /= np.linalg.norm(direction)
            at = sample @ direction
            middle, margin = float(np.median(at)), self.margin(sample.shape[1])
            left, right = sample[at <= middle + margin], sample[at >= middle - margin]
            if max(len(left), len(right)) <= 0.7 * len(sample):
                return Node(direction, middle, (self.grow(left, scale, rng), self.grow(right, scale, rng)))
            return Node(leaf=_number(rng), rows=rows)
        return Node(leaf=_number(rng), rows=rows, unfinished=rows > self.block_rows)


def _unit(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    points = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    points = points.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _reach(node: Node, vectors: np.ndarray, rows: np.ndarray, margin: float) -> Iterator[tuple[np.ndarray, Node]]:
    """The leaves that the vectors in ``rows`` go to."""
    if node.sides is None:
        yield rows, node
        return
    at = vectors[rows] @ node.direction
    yield from _reach(node.sides[0], vectors, rows[at <= node.middle + margin], margin)
    yield from _reach(node.sides[1], vectors, rows[at >= node.middle - margin], margin)


def _places(points: np.ndarray, trees: list[Node], margin: float) -> pa.ListArray:
    """For every vector its leaves in all ``trees``."""
    found = [x for root in trees for x in _reach(root, points, np.arange(len(points)), margin)]
    at = np.concatenate([inside for inside, _ in found])
    order = np.argsort(at, kind="stable")
    node = np.repeat(np.arange(len(found)), [len(inside) for inside, _ in found])[order]
    columns = [np.array([getattr(leaf, name) for _, leaf in found])[node] for name in ("leaf", "rows", "unfinished")]
    starts = np.searchsorted(at[order], np.arange(len(points) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(starts, pa.StructArray.from_arrays(map(pa.array, columns), ["leaf", "rows", "unfinished"]))


def _split_further(placed: DataFrame, shape: Shape, sample_rows: int, seed: int) -> tuple[DataFrame, bool]:
    """Split every unfinished leaf by a tree from a sample of its own; also tells whether unfinished ones are left."""

    def grown(key: tuple[pa.Scalar, ...], sample: pa.Table) -> pa.Table:
        leaf, rows = (k.as_py() for k in key)
        root = shape.grow(_unit(sample.column("vector")), rows / len(sample), np.random.default_rng([seed, leaf]))
        if root.sides is None:  # more samples would not help either
            root.unfinished = False
        return pa.table({"leaf": [leaf], "rows": [rows], "tree": [pickle.dumps(root)], "unfinished": [_any_unfinished(root)]})

    def split(members: pa.Table, tree: pa.Table) -> pa.Table:
        if not len(members):
            return pa.table({"key": pa.array([], pa.int64()), "places": _places(np.zeros((0, 1)), [Node()], 0.0)})
        points = _unit(members.column("vector"))
        # Hardly possible, but a leaf without a sample stays as it is.
        first = {name: members.column(name)[0].as_py() for name in ("leaf", "rows")}
        root = pickle.loads(tree.column("tree")[0].as_py()) if len(tree) else Node(**first)
        return pa.table({"key": members.column("key"), "places": _places(points, [root], shape.margin(points.shape[1]))})

    open_leaves = placed.select("key", "vector", F.explode(F.filter("places", lambda p: p["unfinished"])).alias("at")).select(
        "key", "vector", "at.leaf", "at.rows"
    )
    trees = (
        open_leaves.where(F.pmod(F.xxhash64("key", "leaf"), "rows") < sample_rows)
        .groupBy("leaf", "rows").applyInArrow(grown, "leaf long, rows long, tree binary, unfinished boolean")
        .checkpoint()
    )
    parts = F.expr(f"rows div {5 * shape.block_rows} + 1")  # a large leaf is split by several tasks
    found = (
        open_leaves.withColumn("part", F.pmod("key", parts)).groupBy("leaf", "part")
        .cogroup(trees.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).groupBy("leaf", "part"))
        .applyInArrow(split, f"key long, places {_PLACES}")
        .groupBy("key").agg(F.flatten(F.collect_list("places")).alias("further"))
    )
    finished = F.filter("places", lambda p: ~p["unfinished"])
    placed = placed.join(found, "key", "left").select(
        "kind", "vector", "key", "copies",
        F.when(F.col("further").isNull(), finished).otherwise(F.concat(finished, "further")).alias("places"),
    )
    return placed.checkpoint(), not trees.where("unfinished").isEmpty()


def _any_unfinished(node: Node) -> bool:
    return node.unfinished or (node.sides is not None and any(map(_any_unfinished, node.sides)))


def _earlier(leaves: pa.ListArray, leaf: int) -> np.ndarray:
    """For every row the leaves before ``leaf`` that it is in, as bits."""
    row, number = np.repeat(np.arange(len(leaves)), leaves.value_lengths()), leaves.flatten().to_numpy()
    row, number = row[number < leaf], number[number < leaf]
    known, at = np.unique(number, return_inverse=True)
    member = np.zeros((len(leaves), len(known)), bool)
    member[row, at] = True
    return np.packbits(member, axis=1)


def _linked(
    vectors: np.ndarray, earlier: np.ndarray, sides: np.ndarray | None, least: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs at least ``least`` alike, and whether they share no earlier leaf; a few rows at a time.

    With ``sides``, only pairs from different sides are compared.
    """
    norms = np.sqrt((vectors * vectors).sum(1))
    for part in range(0, len(vectors), 256):
        cosine = vectors[part : part + 256] @ vectors.T / norms[part : part + 256, None] / norms
        a, b = np.nonzero(cosine >= least)
        a += part
        keep = (a < b) if sides is None else (a < b) & (sides[a] != sides[b])
        a, b = a[keep], b[keep]
        for k in range(0, len(a), 20_000):
            i, j = a[k : k + 20_000], b[k : k + 20_000]
            yield i, j, ~(earlier[i] & earlier[j]).any(1)


def near_duplicates(
    vectors: DataFrame, least: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
    label_col: str = "label", trees: int = 6, sample_rows: int = 20_000, seed: int = 1,
    leaf_rows: int = 400, block_rows: int = 2000,
) -> DataFrame:
    """``vec_id, n_links, component_id, kept``: one row per vector.

    Vectors of one label are linked if their cosine, in double precision, is
    ``least`` or more.  ``n_links`` counts the other rows linked directly,
    copies included; ``component_id`` is the smallest id reachable; ``kept``
    marks the row that has it.  Vectors that are NULL, zero, of NULL label or
    with a NULL or non-finite component link with nothing, nor do vectors of
    different length.  Other columns are ignored.

    Trees are grown from about ``sample_rows`` vectors; all vectors are placed
    in them.  Leaves that are still large are split again, each from as large a
    sample of its own, until they hold about ``leaf_rows``, so the work for a
    vector hardly grows with the table.  A task compares about ``block_rows``
    vectors with as many others.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    numbers = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    usable = F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)
    rows = vectors.select(
        F.col(id_col).alias("vec_id"),
        F.when(usable & F.col(label_col).isNotNull(), numbers).alias("vector"),
        F.concat_ws("/", F.col(label_col).cast("string"), F.size(vector_col).cast("string")).alias("kind"),
    )
    # Copies are compared once, with their number as weight.
    texts = rows.where("vector IS NOT NULL").groupBy("kind", "vector").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")
    ).withColumn("key", F.monotonically_increasing_id()).checkpoint()
    shape = Shape(leaf_rows, block_rows, least)
    # Labels with few vectors need no tree.
    sizes = {r["kind"]: r["count"] for r in texts.groupBy("kind").count().where(F.col("count") > leaf_rows).collect()}
    share = F.lit(sample_rows / max(1, sum(sizes.values())) * 1_000_000)
    sample = texts.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < share).select("kind", "vector").toPandas()
    rng, forests = np.random.default_rng(seed), {}
    for kind in sorted(sizes):
        own = sample.loc[sample["kind"] == kind, "vector"]
        points = np.stack(own.to_list()) if len(own) else np.zeros((0, 1))
        points /= np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-300)
        if len(own) > _LEAST_SAMPLE:
            grown = [shape.grow(points, sizes[kind] / len(own), rng) for _ in range(trees)]
        else:
            grown = [Node(leaf=_number(rng), rows=sizes[kind], unfinished=sizes[kind] > block_rows) for _ in range(trees)]
        # A tree that is one finished leaf keeps all pairs together, so no other is needed.
        forests[kind] = next(([root] for root in grown if root.sides is None and not root.unfinished), grown)
    shared = spark.sparkContext.broadcast(forests)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = np.array(batch.column(0).to_pylist(), object)
            order, places = [], []
            for kind in sorted(set(kinds)):
                of = np.flatnonzero(kinds == kind)
                points = _unit(batch.column(1).take(pa.array(of)))
                order.append(of)
                places.append(_places(points, shared.value.get(kind, [Node(rows=1)]), shape.margin(points.shape[1])))
            if order:
                back = pa.array(np.argsort(np.concatenate(order)))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.concat_arrays(places).take(back)], ["kind", "vector", "key", "copies", "places"]
                )

    def compare(cell: pa.Table) -> pa.Table:
        points = cell.column("vector").combine_chunks().flatten().to_numpy().reshape(len(cell), -1)
        side, copies, key = (cell.column(c).to_numpy() for c in ("side", "copies", "key"))
        earlier = _earlier(cell.column("leaves").combine_chunks(), cell.column("leaf")[0].as_py())
        within = cell.column("one")[0] == cell.column("other")[0]
        links, root = np.zeros(len(key), np.int64), np.arange(len(key))
        for a, b, first in _linked(points, earlier, None if within else side, least):
            np.add.at(links, a[first], copies[b[first]])
            np.add.at(links, b[first], copies[a[first]])
            root = local_components(len(key), np.append(np.arange(len(key)), a), np.append(root, b))
        linked = root != np.arange(len(key))
        seen = (links > 0) | linked
        return pa.table({"key": key[seen], "links": links[seen], "root": key[root[seen]]})

    placed = texts.select("kind", "vector", "key", "copies").mapInArrow(
        place, f"kind string, vector array<double>, key long, copies long, places {_PLACES}"
    )
    unfinished = any(_any_unfinished(root) for forest in forests.values() for root in forest)
    while unfinished:
        placed, unfinished = _split_further(placed, shape, sample_rows, seed)
    # The vectors of a large leaf are dealt to blocks, and every two blocks are compared in a cell of their own.
    blocks = F.greatest(F.lit(1), F.round(F.col("at.rows") / block_rows)).cast("long")
    found = (
        placed.select("*", F.explode("places").alias("at"))
        .withColumn("side", F.pmod("key", blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .select(
            "kind", "at.leaf", F.least("side", "other").alias("one"), F.greatest("side", "other").alias("other"), "side",
            F.col("places.leaf").alias("leaves"), "vector", "key", "copies",
        )
        .groupBy("kind", "leaf", "one", "other")
        .applyInArrow(compare, "key long, links long, root long")
        .checkpoint()
    )
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    roots_of = connected_components(found, "key", "root").withColumnRenamed("node", "key")
    grouped = texts.join(links, "key", "left").join(roots_of, "key", "left").select(
        "kind", "vector", "id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "key").alias("component"),
    )
    names = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
    grouped = grouped.join(names, "component").select("kind", "vector", "n_links", "component_id")
    return rows.join(grouped, ["kind", "vector"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component_id", "vec_id")).alias("kept"),
    )
