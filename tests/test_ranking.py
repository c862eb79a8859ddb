"""Distributed ranking and running totals equal their one-task window versions."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from loglens.operators.ranking import global_rank, running_total


def test_global_rank_matches_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("a"), F.col("id").alias("b"))
    order = [F.col("a").desc(), F.col("b").asc()]
    got = {(r.a, r.b): r.rank for r in global_rank(df, order, partitions=7).collect()}
    exp = {(r.a, r.b): r.rn for r in df.withColumn("rn", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == exp


def test_running_total_splits_a_hot_group(spark):
    # One group holds most rows, as one cluster holds most applications.
    df = spark.range(0, 6000).select(
        F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise((F.col("id") % 10).cast("string")).alias("g"),
        F.col("id").alias("t"),
        F.when(F.col("id") % 3 == 0, F.lit(-1)).otherwise(F.lit(1)).alias("v"),
    )
    got = {(r.g, r.t): r.s for r in running_total(df, "g", [F.col("t")], "v", "s", partitions=6).collect()}
    w = Window.partitionBy("g").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    exp = {(r.g, r.t): r.s for r in df.withColumn("s", F.sum("v").over(w)).collect()}
    assert got == exp
