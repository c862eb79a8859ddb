"""Exact search for the vectors with the highest inner products, by histograms of scores.

Queries and candidates are cut into blocks, and every pair of blocks is scored
in one matrix product.  The k-th highest score of each query is found by
histograms: each round counts scores in equal bins over the range in which the
k-th must lie, summed over all blocks, and continues inside the bin that holds
it, until a bin is a single value.  A last pass keeps what is above that value,
and of the scores equal to it those with the smallest ids.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BINS = 4096
_OWN = np.iinfo(np.int64).min + 1  # below every score
_QUERIES, _CANDIDATES = 1024, 8192  # rows in a block, about


def quantized(vector: str, scale: int = 256) -> Column:
    """Every component as ``floor(scale * x)``; NULL if the vector or a component is NULL or not finite."""
    numbers = F.transform(F.col(vector), lambda x: x.cast("double"))
    fine = F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(fine, F.transform(numbers, lambda x: F.floor(x * scale).cast("long")))


def _numbers(count: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))


def _matrix(table: pa.Table, name: str) -> np.ndarray:
    vectors = table.column(name).combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _scores(queries: pa.Table, candidates: pa.Table) -> np.ndarray:
    """Integer inner products; a query's own row gets ``_OWN``."""
    q, c = _matrix(queries, "vector"), _matrix(candidates, "vector")
    largest = float(np.abs(q).max(initial=0)) * float(np.abs(c).max(initial=0)) * q.shape[1]
    exact = largest < 2**53  # doubles are exact and faster
    out = (q.astype(float) @ c.T.astype(float)).astype(np.int64) if exact else q @ c.T
    same = queries.column("id").to_numpy()[:, None] == candidates.column("id").to_numpy()
    return np.where(same, _OWN, out)


def _selected(vectors: DataFrame, queries: Column, k: int, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``query_id, vec_id, score``: the ``k`` highest of each query, and at most ``k`` ties from every block."""
    rows = (
        vectors.select(F.col(id_col).cast("long").alias("id"), quantized(vector_col, scale).alias("vector"), queries.alias("asks"))
        .where("id IS NOT NULL AND vector IS NOT NULL AND size(vector) > 0")
        .withColumn("length", F.size("vector"))
    )
    size = rows.agg(
        F.count("*").alias("n"), F.count_if("asks").alias("asking"),
        F.max(F.array_max(F.transform("vector", F.abs))).alias("largest"),
    ).first()
    across, down = (max(1, -(-n // most)) for n, most in ((size["n"], _CANDIDATES), (size["asking"], _QUERIES)))
    weight = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + F.abs(x))
    asking = rows.where("asks").dropDuplicates(["id"]).select(
        "id", "vector", "length", F.pmod(F.xxhash64("id"), F.lit(down)).alias("row"),
        (-weight * (size["largest"] or 0)).alias("low"), F.lit(0).cast("long").alias("above"),
    )
    blocks = rows.select(
        "id", "vector", "length", F.pmod(F.xxhash64("id"), F.lit(across)).alias("column"),
        F.explode(_numbers(down)).alias("row"),
    )

    def over_blocks(asking: DataFrame, run: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        spread = asking.withColumn("column", F.explode(_numbers(across)))
        cell = ["length", "row", "column"]
        both = lambda q, c: run(q, c) if len(q) and len(c) else empty(schema)
        return spread.groupBy(*cell).cogroup(blocks.groupBy(*cell)).applyInArrow(both, schema)

    def empty(schema: str) -> pa.Table:
        return pa.table({part.split()[0]: pa.array([], pa.int64()) for part in schema.split(",")})

    widest = 2 * (size["largest"] or 0) ** 2 * (rows.agg(F.max("length")).first()[0] or 0) + 1
    step = 1
    while step * _BINS < widest:
        step *= _BINS
    while True:

        def count(q: pa.Table, c: pa.Table, step: int = step) -> pa.Table:
            scores, low = _scores(q, c), q.column("low").to_numpy()
            found = []
            for part in range(0, len(q), 128):
                here = scores[part : part + 128]
                bins = (here - low[part : part + 128, None]) // step
                inside = (here > _OWN) & (bins >= 0) & (bins < _BINS)
                row = np.broadcast_to(np.arange(len(here))[:, None], here.shape)[inside]
                n = np.bincount(row * _BINS + bins[inside], minlength=len(here) * _BINS).reshape(len(here), _BINS)
                # Bins below one at which this block alone has k scores cannot hold the k-th of all blocks.
                higher = n[:, ::-1].cumsum(axis=1)[:, ::-1] - n
                at, bin_ = np.nonzero((n > 0) & (higher < k))
                found.append((at + part, bin_, n[at, bin_]))
            at, bin_, n = (np.concatenate(x) for x in zip(*found))
            return pa.table({"id": q.column("id").to_numpy()[at], "bin": bin_, "n": n})

        histogram = over_blocks(asking, count, "id long, bin long, n long").groupBy("id", "bin").agg(F.sum("n").alias("n"))
        down_to = Window.partitionBy("id").orderBy(F.desc("bin"))
        holding = (
            histogram.withColumn("from_top", F.sum("n").over(down_to))
            .join(asking.select("id", F.col("above").alias("before")), "id")
            .where(F.col("before") + F.col("from_top") >= k)
            .groupBy("id")
            .agg(F.max(F.struct("bin", (F.col("from_top") - F.col("n")).alias("more"))).alias("found"))
        )
        # Queries with fewer than k candidates keep their lowest bound and so take all.
        asking = asking.join(holding, "id", "left").select(
            "id", "vector", "length", "row",
            (F.col("low") + F.coalesce("found.bin", F.lit(0)) * step).alias("low"),
            (F.col("above") + F.coalesce("found.more", F.lit(0))).alias("above"),
        ).checkpoint()
        if step == 1:
            break
        step //= _BINS

    def keep(q: pa.Table, c: pa.Table) -> pa.Table:
        order = np.argsort(c.column("id").to_numpy(), kind="stable")
        c = c.take(pa.array(order))
        scores = _scores(q, c)
        kth = q.column("low").to_numpy()[:, None]
        tied = scores == kth
        tied &= np.cumsum(tied, axis=1) <= k - q.column("above").to_numpy()[:, None]
        at, of = np.nonzero((scores > kth) | tied)
        return pa.table({
            "query_id": q.column("id").to_numpy()[at], "vec_id": c.column("id").to_numpy()[of], "score": scores[at, of],
        })

    return over_blocks(asking, keep, "query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, queries: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` highest inner products with other rows.

    ``queries`` says which rows are queries; every row is a candidate for
    every query but those with its id.  Ties go to smaller ids.  If there are
    fewer candidates, all are returned.  Rows without an id and vectors that
    ``quantized`` makes NULL take no part, and only vectors of equal length are
    compared.  Scores must fit a long.  Other columns are ignored.
    """
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        _selected(vectors, queries, k, id_col, vector_col, scale)
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
