"""Shared pieces of the streaming jobs: landing-folder sources, runs to
completion, and idempotent upserts into versioned tables.

Sources are folders where new Parquet files land (one per delivery).  Spark's
file source records which files each micro-batch read in the checkpoint, so a
restarted query neither skips nor re-reads a file.  Sinks publish through
``foreachBatch`` under the micro-batch id: a batch replayed after a failure
finds its version already committed and publishes nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loglens.sinks.versioned import VersionedTable


def read_landing(
    spark: SparkSession, folder: str, schema: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the Parquet files landing in ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run_available(
    writer: DataStreamWriter, checkpoint: str, state_partitions: int | None = None
) -> None:
    """Process everything available now, in as many micro-batches as needed, then stop.

    Call again later (same checkpoint) to pick up files that landed since.
    ``state_partitions`` sets how many partitions a stateful query keeps its
    state in; Spark fixes that number in the checkpoint when the query first
    starts (it is the shuffle partition count at that moment), so it is set
    only while the query starts and restored afterwards.  ``None`` keeps the
    session's setting.
    """
    spark = SparkSession.getActiveSession()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key) if (spark is not None and state_partitions) else None
    if previous is not None:
        spark.conf.set(key, str(state_partitions))
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        if previous is not None:
            spark.conf.set(key, previous)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def upsert_replace(table: VersionedTable, changes: DataFrame, keys: Sequence[str], version: int) -> None:
    """Replace the rows of ``keys`` present in ``changes``; insert the others."""
    current = table.latest()
    if current is None:
        table.write(changes, version=version)
        return
    # Used twice below; without this the micro-batch and its state would be worked out twice.
    changes = changes.persist()
    try:
        merged = current.join(changes.select(*keys), list(keys), "left_anti").unionByName(changes)
        table.write(merged, version=version)
    finally:
        changes.unpersist()


def publish_each_batch(fn: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a per-batch publisher so that versions start at 1 (batch ids start at 0)."""

    def handler(df: DataFrame, batch_id: int) -> None:
        fn(df, batch_id + 1)

    return handler


def window_columns(col: str = "window") -> list:
    return [F.col(f"{col}.start").alias("window_start"), F.col(f"{col}.end").alias("window_end")]
