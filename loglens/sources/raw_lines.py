"""Raw log files as numbered lines.

Spark reads a large file in parts, and a part does not know how many lines
come before it.  The lines are therefore stored once with their order inside
their part; the counts of the parts, one row each, then say where each begins.
No file needs a task of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.session import fresh_dir
from loglens.sinks.files import write_table


def _below(folder: str) -> Column:
    """The path below ``folder`` as it was written; file metadata encodes spaces and other characters."""
    name = folder.rstrip("/").rsplit("/", 1)[-1]
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.substring_index(path, f"/{name}/", -1) if name else path


def numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``file_path string, line_no long, value string``: every line of every file below ``folder``.

    A line ends at a newline character only, and blank lines count.  ``file_path``
    is the path below the folder.  The numbers do not depend on how files are divided.
    """
    lines = (
        spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
        .select(
            _below(folder).alias("file_path"),
            F.col("_metadata.file_block_start").alias("part"),
            F.monotonically_increasing_id().alias("at"),
            "value",
        )
    )
    stored = spark.read.schema(lines.schema).parquet(write_table(lines, fresh_dir(spark, "raw-lines")))
    # Within a part, ``at`` goes up by one from line to line.
    parts = stored.groupBy("file_path", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("file_path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select("file_path", "part", (F.coalesce(before, F.lit(0)) - F.col("first") + 1).alias("shift"))
    # Hashing the few starts spares sorting the lines.
    return stored.join(starts.hint("shuffle_hash"), ["file_path", "part"]).select("file_path", (F.col("at") + F.col("shift")).alias("line_no"), "value")
