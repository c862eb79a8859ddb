"""Trip quality jobs: remove repeated deliveries and quarantine invalid rows.

Both jobs write their tables in a single pass over the trips.  Dedup writes
each distinct row once with the number of copies delivered, and its report
is computed from that written table, not from a second scan of the input.
Validation tags every row with the first rule it breaks and writes one table
partitioned by ``status`` (``valid`` / ``quarantined``), so the clean table
and the quarantine table come out of the same scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import trips as trip_ops
from loglens.sinks.files import write_table


def dedup_trips(spark: SparkSession, trips: DataFrame, out_dir: str) -> DataFrame:
    """Write distinct trip rows (with ``copies``) and return the per-month report."""
    table = write_table(trip_ops.dedup_counts(trips), f"{out_dir}/trips_distinct")
    return trip_ops.dedup_report(spark.read.parquet(table))


def quarantine_trips(spark: SparkSession, trips: DataFrame, out_dir: str, year: int = 2021) -> DataFrame:
    """Write valid and quarantined trips; return every row with its ``reason``."""
    tagged = trip_ops.validate_trips(trips, year=year).withColumn(
        "status", F.when(F.col("reason") == "", "valid").otherwise("quarantined")
    )
    table = write_table(tagged, f"{out_dir}/trips_checked", partition_by=["status"])
    return spark.read.parquet(table).select(*trip_ops.VALIDATION_COLUMNS, "reason")


def clean_trips(spark: SparkSession, out_dir: str) -> DataFrame:
    """The valid rows written by ``quarantine_trips`` (partition-pruned read)."""
    return spark.read.parquet(f"{out_dir}/trips_checked").where(F.col("status") == "valid")


def quarantined_trips(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows ``quarantine_trips`` set aside, with their reasons."""
    return spark.read.parquet(f"{out_dir}/trips_checked").where(F.col("status") == "quarantined")
