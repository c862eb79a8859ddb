"""Writers for job outputs: single CSV files, text reports and tables.

Writers never overwrite: a job writes into a folder it was given fresh, and
an existing path is an error rather than something to delete.  Small results
(one row per application, day or level) are written as one file; large
tables keep Spark's parallel layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

# CSV that pandas and spreadsheets read back unchanged: RFC 4180 quoting,
# spaces kept, times as YYYY-MM-DD HH:MM:SS.  Spark writes an empty string as
# "" and NULL as an empty field, so the two stay apart on reading.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
}


def write_single_csv(df: DataFrame, path: str, order: Sequence[str | Column] = ()) -> str:
    """Write ``df`` as one CSV file (in a folder of its own) with a header row.

    With ``order`` the rows are sorted in the one task that writes them;
    sorted partitions could reach it in another order.
    """
    out = df.repartition(1)
    out = out.sortWithinPartitions(*order) if order else out
    out.write.options(**CSV_OPTIONS).csv(path)
    return path


def write_lines(lines: DataFrame, path: str) -> str:
    """Write a ``line_no, line`` report as one UTF-8 text file in line order."""
    lines.repartition(1).sortWithinPartitions("line_no").select("line").write.text(path)
    return path


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet") -> str:
    """Write ``df`` as a table folder, optionally partitioned by columns."""
    writer = df.write.format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path
