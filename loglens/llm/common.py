"""Helpers the operators of this package share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps read the stored rows instead of repeating the work, and a lost
    executor cannot make two readers see different rows.  The folder stays
    until whoever runs the job clears the shared folder.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def small_batches(df: DataFrame) -> None:
    """Let the session send texts to Python a few megabytes at a time.

    By default 10,000 rows or 64 MB go together, and Spark holds several such
    batches outside its heap for every task.
    """
    df.sparkSession.conf.set(_BATCH_BYTES, 4 << 20)


def utf8(text: str) -> Column:
    """The text's UTF-8 bytes; NULL reads as empty."""
    return F.coalesce(F.col(text).cast("string").cast("binary"), F.lit(b""))


def sliced(column: pa.Array, rows: int = 500) -> Iterator:
    """A column's values as Python objects, few of them at a time.

    Python workers live on from stage to stage, so what Arrow keeps for later
    batches, some 50 MB a worker, is given back at the end.
    """
    for start in range(0, len(column), rows):
        yield from column.slice(start, rows).to_pylist()
    pa.default_memory_pool().release_unused()


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 linked by ``a[i], b[i]``: the smallest node each can reach."""
    label = np.arange(n)
    while len(a):
        la, lb = label[a], label[b]
        apart = la != lb
        if not apart.any():
            break
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
        while True:
            further = label[label]
            if (further == label).all():
                break
            label = further
    return label
