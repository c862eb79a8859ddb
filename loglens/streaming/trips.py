"""Streaming daily trip totals as monthly files land, with and without a watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.time import in_year, instant_utc_date, wall_clock_instant
from loglens.operators.daily import PICKUP
from loglens.sinks.versioned import BatchLog, VersionedTable
from loglens.streaming.common import publish_each_batch, read_landing, run_available, upsert_replace

DAILY_SCHEMA = "pickup_date date, trips bigint, fare_total double, max_source_month string"
WATERMARK_SCHEMA = "pickup_date date, trips bigint"


def daily_counts_stream(trips: DataFrame, year: int = 2021) -> DataFrame:
    """Running trips, fare total and latest delivering month per pickup date."""
    return (
        trips.where(in_year(PICKUP, year))
        .groupBy(F.to_date(PICKUP).alias("pickup_date"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("fare_amount").alias("fare_total"),
            F.max("source_month").alias("max_source_month"),
        )
    )


def streaming_daily_trip_counts(
    spark: SparkSession, source: str, schema: str, work_dir: str, max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Days changed by each micro-batch are replaced in the day table; late rows count."""
    table = VersionedTable(spark, f"{work_dir}/daily", DAILY_SCHEMA)
    stream = daily_counts_stream(read_landing(spark, source, schema, max_files_per_trigger))
    writer = stream.writeStream.outputMode("update").foreachBatch(
        publish_each_batch(lambda df, v: upsert_replace(table, df, ["pickup_date"], v))
    )
    run_available(writer, f"{work_dir}/daily_checkpoint", state_partitions)
    return table.latest()


def watermarked_daily_stream(trips: DataFrame, delay: str = "1 day") -> DataFrame:
    """Trips per pickup day, each day emitted once the watermark has passed it.

    Rows older than the watermark (latest pickup seen minus ``delay``) are
    dropped by Spark, which keeps the aggregation state bounded.  A pickup after
    the month that delivered it cannot be true; it is left out, or one such row
    would make all later deliveries late.  Watermarks
    need zoned timestamps, so the wall-clock pickup is mapped to an instant as
    if it were UTC and window starts are mapped back to dates the same way.
    """
    return (
        trips.where(F.col(PICKUP) < F.add_months(F.to_date(F.concat("source_month", F.lit("-01"))), 1).cast("timestamp_ntz"))
        .select(wall_clock_instant(PICKUP).alias("event_time"))
        .withWatermark("event_time", delay)
        .groupBy(F.window("event_time", "1 day"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .select(instant_utc_date(F.col("window.start")).alias("pickup_date"), "trips")
    )


def streaming_trip_watermark_daily(
    spark: SparkSession, source: str, schema: str, work_dir: str, max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Finalized days, appended once each; days still open at the end are not emitted.

    Run it after each delivery with the same ``work_dir``: the watermark moves
    between micro-batches, so a delivery should be one, however many files it has.
    """
    log = BatchLog(spark, f"{work_dir}/watermark_daily", WATERMARK_SCHEMA)
    stream = watermarked_daily_stream(read_landing(spark, source, schema, max_files_per_trigger))
    writer = stream.writeStream.outputMode("append").foreachBatch(
        publish_each_batch(lambda df, v: log.append(df, v))
    )
    run_available(writer, f"{work_dir}/watermark_checkpoint", state_partitions)
    return log.read()


DAILY_TRIP_COUNTS_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips, sum(fare_amount) AS fare_total,
       max(source_month) AS max_source_month
FROM taxi_trips WHERE tpep_pickup_datetime >= TIMESTAMP '2021-01-01' AND tpep_pickup_datetime < TIMESTAMP '2022-01-01'
GROUP BY 1
"""
