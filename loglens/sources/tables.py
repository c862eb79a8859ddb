"""Readers for the Parquet tables the analyses start from.

A data folder holds one Parquet file (or folder) per table, named after the
table.  Readers return lazy DataFrames: Catalyst prunes columns and pushes
filters into the Parquet scan of whatever the analysis finally uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CONTAINER_LOG_LINES = "container_log_lines"
LOG_FILE_LISTING = "log_file_listing"
APPLICATION_EVENT_LINES = "application_event_lines"
TAXI_TRIPS = "taxi_trips"
TAXI_ZONES = "taxi_zones"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table from a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_path string, line_no int, value string``: one row per physical line."""
    return read_table(spark, data_dir, CONTAINER_LOG_LINES)


def event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_path string, line_no bigint, value string``: one JSON object a line of an application's event log."""
    return read_table(spark, data_dir, APPLICATION_EVENT_LINES)


def log_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_path, size_bytes, modified_at``: one row per stored object."""
    return read_table(spark, data_dir, LOG_FILE_LISTING)


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxi trip records with their delivering ``source_month``."""
    return read_table(spark, data_dir, TAXI_TRIPS)


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The taxi zone lookup (one row per location id)."""
    return read_table(spark, data_dir, TAXI_ZONES)
