"""Incremental ingestion of log files and an application timeline kept current
by merging.

Ingestion is file-granular and exactly-once without a transactional table
format.  Each run:

1. finds the files of its input that are not yet in the ingest log (an
   anti-join against a table with one row per ingested file);
2. parses their lines, drops repeated deliveries, and appends them to the
   line table under a fresh ``batch_id`` (partitioned by cluster and
   application), and appends lines with an impossible timestamp to a
   quarantine table;
3. only then appends the batch's files to the ingest log.

Readers see only batches recorded in the log.  A run that dies before step 3
leaves rows that no reader sees, and the next run ingests those files again
under a new batch, so nothing is lost or counted twice.

The timeline is a ``VersionedTable``: each merge publishes a new version and
readers take the newest committed one, so a reader never sees a half-written
merge.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions import logs
from loglens.operators import chunks
from loglens.operators import oracle_sql as q
from loglens.operators import usage
from loglens.sinks.versioned import VersionedTable, path_exists

LINE_COLUMNS = [
    "file_path",
    "line_no",
    "application_id",
    "cluster_id",
    "app_number",
    "log_time",
    "log_level",
    "value",
]


def parse_lines(lines: DataFrame) -> DataFrame:
    """The parsed line table's columns, one row per (file_path, line_no)."""
    return (
        lines.select("file_path", "line_no", "value")
        .dropDuplicates(["file_path", "line_no"])
        .select(
            "file_path",
            "line_no",
            *[c.alias(n) for n, c in logs.application_columns("file_path").items()],
            logs.log_time("value").alias("log_time"),
            logs.log_level("value").alias("log_level"),
            "value",
        )
    )


def impossible_times(lines: DataFrame) -> DataFrame:
    """Lines whose leading timestamp text is not a real calendar time."""
    ts = logs.timestamp_text("value")
    return (
        lines.select("file_path", "line_no", ts.alias("ts_text"), "value")
        .where((F.col("ts_text") != "") & logs.parse_log_time(F.col("ts_text")).isNull())
        .dropDuplicates(["file_path", "line_no"])
    )


class LineStore:
    """A parsed line table with its ingest log and quarantine, under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.lines_path = f"{self.root}/lines"
        self.log_path = f"{self.root}/ingested_files"
        self.quarantine_path = f"{self.root}/quarantine"

    def ingested_files(self) -> DataFrame:
        if not path_exists(self.spark, self.log_path):
            return self.spark.createDataFrame([], "file_path string, batch_id string")
        return self.spark.read.parquet(self.log_path)

    def ingest(self, lines: DataFrame) -> str | None:
        """Ingest the files of ``lines`` not ingested before; returns the batch id.

        The new lines are counted, which needs only their files' names, and dealt
        to tasks of about equal size.  They are parsed and written under a fresh
        batch id, and the quarantine rows and the batch's file list are
        then taken from that written batch (partition-pruned), not from the
        input again.  The ingest log is written last, which commits the batch.
        """
        pending = lines
        if path_exists(self.spark, self.log_path):
            pending = lines.join(self.ingested_files().select("file_path"), "file_path", "left_anti")
        tasks = chunks.tasks_for(pending)
        batch = uuid.uuid4().hex
        # Range partitioning on (cluster, application, file, line) gives each task a
        # contiguous slice: few partition folders per task, so few files, while
        # a hot application or a large file still spreads over several tasks.
        (
            parse_lines(pending.repartition(tasks, "file_path", "line_no"))
            .repartitionByRange(tasks, "cluster_id", "application_id", "file_path", "line_no")
            .withColumn("batch_id", F.lit(batch))
            .write.mode("append")
            .partitionBy("cluster_id", "application_id", "batch_id")
            .parquet(self.lines_path)
        )
        if not path_exists(self.spark, self.lines_path):
            return None
        written = (
            self.spark.read.schema(f"{_LINE_SCHEMA}, batch_id string")
            .parquet(self.lines_path)
            .where(F.col("batch_id") == batch)
        )
        if written.isEmpty():
            return None
        impossible_times(written).withColumn("batch_id", F.lit(batch)).write.mode("append").parquet(
            self.quarantine_path
        )
        written.select("file_path").distinct().withColumn("batch_id", F.lit(batch)).write.mode(
            "append"
        ).parquet(self.log_path)
        return batch

    def _committed(self, path: str, schema: str) -> DataFrame | None:
        if not path_exists(self.spark, path):
            return None
        # One row per batch: bounded by the number of runs.
        batches = self.ingested_files().select("batch_id").distinct()
        df = self.spark.read.schema(f"{schema}, batch_id string").parquet(path)
        return df.join(F.broadcast(batches), "batch_id", "left_semi")

    def table(self) -> DataFrame:
        """Lines of committed batches, in the parsed table's columns."""
        df = self._committed(self.lines_path, _LINE_SCHEMA)
        if df is None:
            return self.spark.createDataFrame([], _LINE_SCHEMA)
        # An empty partition value is stored as the default partition and reads as NULL.
        return df.withColumns(
            {c: F.coalesce(F.col(c), F.lit("")) for c in ("cluster_id", "application_id")}
        ).select(*LINE_COLUMNS)

    def quarantine(self) -> DataFrame:
        schema = "file_path string, line_no int, ts_text string, value string"
        df = self._committed(self.quarantine_path, schema)
        if df is None:
            return self.spark.createDataFrame([], schema)
        return df.select("file_path", "line_no", "ts_text", "value")


_LINE_SCHEMA = (
    "file_path string, line_no int, application_id string, cluster_id string, app_number string, "
    "log_time timestamp_ntz, log_level string, value string"
)


def files_modified_before(listing: DataFrame, cutoff_utc: str) -> DataFrame:
    """``file_path`` of listed files modified before a UTC instant (``YYYY-MM-DD HH:MM:SS``)."""
    cutoff = F.expr(f"TIMESTAMP '{cutoff_utc}+00:00'")
    return listing.where(F.col("modified_at") < cutoff).select("file_path")


# ----------------------------------------------------------- versioned timeline

def merge_timeline_rows(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert: an application in both keeps the earlier start and the later end."""
    a = current.alias("a")
    b = incoming.alias("b")
    merged = a.join(b, F.col("a.application_id") == F.col("b.application_id"), "full_outer")
    return merged.select(
        F.coalesce("a.cluster_id", "b.cluster_id").alias("cluster_id"),
        F.coalesce("a.application_id", "b.application_id").alias("application_id"),
        F.coalesce("a.app_number", "b.app_number").alias("app_number"),
        F.least("a.start_time", "b.start_time").alias("start_time"),
        F.greatest("a.end_time", "b.end_time").alias("end_time"),
    )


def upsert_timeline(table: VersionedTable, incoming: DataFrame, version: int | None = None) -> DataFrame:
    """Merge ``incoming`` timeline rows into the table; returns the new version."""
    current = table.latest()
    merged = incoming if current is None else merge_timeline_rows(current, incoming)
    table.write(merged.select(*usage.TIMELINE_COLUMNS), version=version)
    return table.latest()


PARSED_LINES_SQL = f"""
SELECT DISTINCT ON (file_path, line_no) file_path, line_no, {q.APPLICATION_ID} AS application_id,
       {q.CLUSTER_ID} AS cluster_id, {q.APP_NUMBER} AS app_number, {q.LOG_TIME} AS log_time,
       {q.LEVEL} AS log_level, value
FROM container_log_lines
"""
