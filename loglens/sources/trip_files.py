"""Monthly trip files: choosing months, reading them as one table, and
checking each delivered file.

Two layouts are supported.  A partitioned folder (``source_month=YYYY-MM/``)
is read through its root with a filter on the partition column, which
Spark's partition pruning turns into a listing of the chosen folders only.
Flat files named by a template (``.../yellow_tripdata_YYYY-MM.parquet``) are
expanded into exactly the chosen paths.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

MONTH_COLUMN = "source_month"


def month_range(first: str, last: str) -> list[str]:
    """``YYYY-MM`` months from ``first`` to ``last`` inclusive."""
    y, m = int(first[:4]), int(first[5:7])
    ly, lm = int(last[:4]), int(last[5:7])
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def monthly_paths(template: str, months: Iterable[str]) -> list[str]:
    """Expand a path template with ``{year}``, ``{month}`` and ``{ym}`` fields."""
    return [template.format(year=m[:4], month=m[5:7], ym=m) for m in months]


def read_months(spark: SparkSession, root: str, months: Sequence[str]) -> DataFrame:
    """Rows of the chosen months from a ``source_month=``-partitioned folder.

    Only the chosen partition folders are listed and read; a month without a
    folder contributes nothing.
    """
    df = spark.read.parquet(root)
    return df.where(F.col(MONTH_COLUMN).isin(list(months)))


def read_month_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read a list of monthly Parquet files as one table (all must exist)."""
    return spark.read.parquet(*paths)


def delivered_months(spark: SparkSession, template: str) -> list[str]:
    """Months that have a file under a ``{ym}`` template, sorted."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(template.format(ym="*"))
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    name = re.compile(re.escape(template.rsplit("/", 1)[-1]).replace(re.escape("{ym}"), r"(\d{4}-\d{2})"))
    return sorted(m[1] for status in found if (m := name.fullmatch(status.getPath().getName())))


@dataclass(frozen=True)
class FileRead:
    """What one file gave: its summary row, or the reason why it could not be read."""

    month: str
    summary: Row | None
    reason: str | None


def read_each(
    spark: SparkSession, template: str, months: Sequence[str], summary: Sequence[Column], at_once: int = 8
) -> list[FileRead]:
    """Read every month's file on its own and to its end, and summarize it by aggregates.

    Each file is a Spark job, so a damaged file fails alone and a large one is
    still spread over tasks.  All columns of all rows are decoded: a count alone
    would read no more than the file's footer.
    """

    def read(month: str) -> FileRead:
        try:
            options = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}
            rows = spark.read.options(**options).parquet(template.format(ym=month))
            whole = F.bit_xor(F.xxhash64(*rows.columns)).alias("_whole")
            return FileRead(month, rows.agg(*summary, whole).first(), None)
        except (PySparkException, Py4JError) as error:
            causes = re.findall(r"(?:Caused by: |^)([^\n]+)", str(error))
            return FileRead(month, None, causes[-1][:500] if causes else type(error).__name__)

    with ThreadPoolExecutor(at_once) as pool:
        return list(pool.map(read, months))


def delivery_audit(spark: SparkSession, template: str, year: int = 2021) -> DataFrame:
    """``month, status, rows, reason`` for each month of ``year`` and each other month with a file.

    ``status`` is ``missing``, ``unreadable`` or ``readable``; an empty file is
    readable and has 0 rows.  ``reason`` says why a file could not be read.
    """
    delivered = delivered_months(spark, template)
    read = {f.month: f for f in read_each(spark, template, delivered, [F.count("*").alias("rows")])}
    rows = []
    for month in sorted({*month_range(f"{year}-01", f"{year}-12"), *delivered}):
        found = read.get(month)
        status = "missing" if found is None else "unreadable" if found.reason else "readable"
        rows.append((month, status, found.summary["rows"] if status == "readable" else None, found and found.reason))
    return spark.createDataFrame(rows, "month string, status string, rows bigint, reason string")


def file_row_counts(spark: SparkSession, template: str) -> tuple[DataFrame, DataFrame]:
    """Per delivered month its rows, NULL pickups and first and last pickup; and ``source_month, reason`` of files that failed."""
    pickup = F.col("tpep_pickup_datetime")
    summary = [
        F.count("*").alias("rows"), F.count_if(pickup.isNull()).alias("null_pickups"),
        F.min(pickup).alias("min_pickup"), F.max(pickup).alias("max_pickup"),
    ]
    read = read_each(spark, template, delivered_months(spark, template), summary)
    counts = [(f.month, *f.summary[:4]) for f in read if f.summary]
    failures = [(f.month, f.reason) for f in read if f.reason]
    return (
        spark.createDataFrame(counts, "source_month string, rows bigint, null_pickups bigint, min_pickup timestamp_ntz, max_pickup timestamp_ntz"),
        spark.createDataFrame(failures, "source_month string, reason string"),
    )
