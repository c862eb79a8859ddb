"""Ranking a result whose size grows with the data, without a one-task window.

``row_number()`` over an unpartitioned window moves every row to a single
task.  That is fine for results bounded by a small constant (levels, a top-k)
but not for results with one row per application or file.  ``global_rank``
range-partitions the rows on the sort keys, numbers them inside each range,
and adds the running count of the earlier ranges, which is a table with one
row per partition.  The range-partitioned rows are checkpointed (the inputs
here are derived tables, one row per application or event), which pins the
partition ids and cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import ensure_checkpoint_dir


def global_rank(df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (which must be total)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(spark)
    # Checkpointed so both uses below see the same partition ids even if the
    # range exchange were executed twice (its bounds come from sampling).
    sorted_df = df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    local = sorted_df.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order))
    )
    sizes = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, safe to broadcast.
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_pid", "_local", "_offset")
    )


def running_total(
    df: DataFrame,
    group: str,
    order: list[Column],
    value: str,
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = running sum of ``value`` within ``group`` in ``order``.

    A window partitioned by ``group`` would put a hot group in one task.
    Instead the rows are range-partitioned on ``(group, order)``, so one group
    may span several tasks; each task sums its own slice, and a slice's offset
    is the total of the same group's slices in earlier partitions, taken from
    a table with one row per (partition, group).  ``order`` must be total
    within a group for the result to be deterministic.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(spark)
    keyed = (
        df.repartitionByRange(n, F.col(group), *order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    )
    local = keyed.withColumn(
        "_local",
        F.sum(value).over(
            Window.partitionBy("_pid", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    slices = keyed.groupBy("_pid", group).agg(F.sum(value).alias("_slice"))
    offsets = slices.select(
        "_pid",
        group,
        F.coalesce(
            F.sum("_slice").over(
                Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        local.join(offsets, ["_pid", group])
        .withColumn(name, F.col("_offset") + F.col("_local"))
        .drop("_pid", "_local", "_offset")
    )
