"""Event logs turned into a table of finished task attempts, unreadable lines set aside.

Both come out of one pass over the logs: the table is partitioned by ``part``,
and each reader sees its own partition only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import event_logs
from loglens.sinks.files import write_table


@dataclass(frozen=True)
class EventTables:
    spark: SparkSession
    path: str

    def tasks(self) -> DataFrame:
        """Finished task attempts, one row each."""
        return self.spark.read.parquet(self.path).where("part = 'tasks'").drop("value", "part")

    def quarantine(self) -> DataFrame:
        """``file_path, line_no, value`` of lines that are no complete JSON object, such as one cut off where a driver died."""
        return self.spark.read.parquet(self.path).where("part = 'unreadable'").select("file_path", "line_no", "value")


def ingest_event_logs(spark: SparkSession, lines: DataFrame, out_dir: str) -> EventTables:
    """Write the task table and the quarantine of ``file_path, line_no, value`` lines below a new folder."""
    path = write_table(event_logs.tasks_and_unreadable(lines), f"{out_dir}/events", partition_by=["part"])
    return EventTables(spark, path)
