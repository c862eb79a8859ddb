"""Readers for results written earlier by the jobs (CSV with a declared schema).

Identifiers such as ``cluster_id`` and ``app_number`` are read as strings so
leading zeros survive, and times are parsed back as wall-clock values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.sinks.files import CSV_OPTIONS

TIMELINE_SCHEMA = (
    "cluster_id string, application_id string, app_number string, "
    "start_time timestamp_ntz, end_time timestamp_ntz"
)
LEVEL_COUNTS_SCHEMA = "log_level string, count bigint"
CLUSTER_SUMMARY_SCHEMA = (
    "rank int, cluster_id string, num_applications bigint, "
    "cluster_first_app timestamp_ntz, cluster_last_app timestamp_ntz"
)


def read_result_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV written by ``write_single_csv`` with an explicit schema."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def read_timeline(spark: SparkSession, path: str) -> DataFrame:
    """A saved application timeline, identifiers as strings.

    Spark's CSV reader returns a written empty string as NULL; timeline
    identifiers are never NULL (a path without an application gives ''), so
    they are restored to ''.
    """
    df = read_result_csv(spark, path, TIMELINE_SCHEMA)
    ids = ["cluster_id", "application_id", "app_number"]
    return df.withColumns({c: F.coalesce(F.col(c), F.lit("")) for c in ids})
