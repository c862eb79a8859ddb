"""A saved daily trip summary that grows with the monthly deliveries.

A refresh computes only the days that new files touch and adds them as a new
version; a reader takes each day's newest.  Nothing saved earlier is rewritten
or removed, so a refresh that dies half-way changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.time import in_year
from loglens.operators import daily
from loglens.sinks.versioned import VersionedTable

_METRICS = (
    "num_trips bigint, mean_trip_distance double, max_mta_tax double, q95_fare_amount double, "
    "min_tip_amount double, mean_passenger_count bigint"
)
SCHEMA = f"dt_year int, dt_month int, dt_day int, {_METRICS}"


class DailySummary:
    """Daily trip metrics of one year, saved below ``root``."""

    def __init__(self, spark: SparkSession, root: str, year: int = 2021):
        self.spark, self.year = spark, year
        self.table = VersionedTable(spark, root, SCHEMA)

    def refresh(self, trips: DataFrame, arrived: DataFrame | None = None) -> int:
        """Compute anew the days with a pickup in ``arrived`` from all ``trips``; every day if nothing is given.

        Returns the version that holds them.  Days in which nothing arrived keep
        their rows and their files.
        """
        if arrived is not None:
            touched = arrived.where(in_year(daily.PICKUP, self.year)).select(F.to_date(daily.PICKUP).alias("day")).distinct()
            trips = trips.withColumn("day", F.to_date(daily.PICKUP)).join(touched, "day", "left_semi")
        return self.table.write(daily.daily_trip_metrics(trips, year=self.year))

    def current(self) -> DataFrame:
        """The newest row of each day, with the ``version`` that computed it."""
        days = self.table.every_version()
        newest = F.max_by(F.struct(*[c for c in days.columns if c not in daily.DAY_KEYS]), "version")
        return days.groupBy(*daily.DAY_KEYS).agg(newest.alias("newest")).select(*daily.DAY_KEYS, "newest.*")
