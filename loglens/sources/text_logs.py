"""Raw container log files read as text, one row per physical line.

The file a line came from is taken from the scan's hidden ``_metadata``
column, which stays correct after shuffles (unlike ``input_file_name()``).
Many small log files are packed into one task by Spark's file splitting
(``spark.sql.files.maxPartitionBytes`` / ``openCostInBytes``).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def _folders_listed_together(spark: SparkSession) -> Iterator[None]:
    """List many folders in each task: left alone, Spark starts one for every folder, which takes longer than listing it."""
    before = spark.conf.get(_LISTING_TASKS)
    spark.conf.set(_LISTING_TASKS, min(int(before), 16 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(_LISTING_TASKS, before)


def scan_text_logs(
    spark: SparkSession,
    paths: str | Sequence[str],
    recursive: bool = True,
    with_path: bool = True,
    line_sep: str | None = "\n",
) -> DataFrame:
    """Read every line of every file under ``paths`` (globs allowed).

    Returns ``value string`` and, with ``with_path``, ``file_path string``.
    A path that matches nothing raises, so an empty run cannot pass silently.
    Lines end at ``\n`` only, so a trailing carriage return stays part of the
    line; ``line_sep=None`` restores Spark's any-newline splitting.  Works for
    local folders and object stores (``s3a://`` with the Hadoop AWS connector
    on the classpath).
    """
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    path_list = [paths] if isinstance(paths, str) else list(paths)
    with _folders_listed_together(spark):
        df = reader.text(path_list)
    if with_path:
        df = df.select(F.col("value"), F.col("_metadata.file_path").alias("file_path"))
    return df

