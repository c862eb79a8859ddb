"""A table published in versions, for merges and streaming upserts.

Each write goes to a new folder ``v<N>-<unique>``; a version counts only once
Spark's job commit has left its ``_SUCCESS`` marker, and readers take the
highest committed version.  A write that dies half-way therefore leaves a
folder no reader looks at, a retried write never deletes anything, and a
reader never sees a half-written table.  Streaming writers pass the batch id
as the version, so replaying a batch after a restart publishes nothing twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return fs.exists(hpath)


def child_names(spark: SparkSession, path: str) -> list[str]:
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath)]


class VersionedTable:
    """Parquet table under ``root`` whose newest committed version is current."""

    def __init__(self, spark: SparkSession, root: str, schema: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _committed(self) -> dict[int, str]:
        out: dict[int, str] = {}
        for name in sorted(child_names(self.spark, self.root)):
            if name.startswith("v") and "-" in name and name[1:].split("-", 1)[0].isdigit():
                if path_exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                    out[int(name[1:].split("-", 1)[0])] = name
        return out

    def versions(self) -> list[int]:
        return sorted(self._committed())

    def latest(self) -> DataFrame | None:
        committed = self._committed()
        if not committed:
            if self.schema is None:
                return None
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(f"{self.root}/{committed[max(committed)]}")

    def every_version(self) -> DataFrame:
        """The rows of all committed versions, each with its ``version``."""
        reader = self.spark.read if self.schema is None else self.spark.read.schema(self.schema)
        rows = reader.parquet(*[f"{self.root}/{name}" for name in self._committed().values()])
        of = F.regexp_extract("_metadata.file_path", r"/v(\d+)-[0-9a-f]+/[^/]*$", 1)
        return rows.select("*", of.cast("long").alias("version"))

    def write(self, df: DataFrame, version: int | None = None) -> int:
        """Publish ``df`` as ``version`` (default: the next one); a committed version is kept."""
        committed = self._committed()
        if version is None:
            version = (max(committed) + 1) if committed else 1
        elif version in committed:
            return version
        df.write.parquet(f"{self.root}/v{version:012d}-{uuid.uuid4().hex[:8]}")
        return version


class BatchLog:
    """Rows appended once per batch id; a replayed batch id adds nothing.

    Each batch is written to its own folder ``b<id>-<unique>``; readers take
    one committed folder per batch id.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _committed(self) -> dict[int, str]:
        out: dict[int, str] = {}
        for name in sorted(child_names(self.spark, self.root)):
            if name.startswith("b") and "-" in name and name[1:].split("-", 1)[0].isdigit():
                if path_exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                    out.setdefault(int(name[1:].split("-", 1)[0]), name)
        return out

    def append(self, df: DataFrame, batch_id: int) -> None:
        if batch_id in self._committed():
            return
        df.write.parquet(f"{self.root}/b{batch_id:012d}-{uuid.uuid4().hex[:8]}")

    def read(self) -> DataFrame:
        folders = [f"{self.root}/{n}" for n in self._committed().values()]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)
