"""How many taxis each borough will need in every hour of a month to come."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.trips import PICKUP, in_year, with_borough


def borough_demand_forecast(
    trips: DataFrame, zones: DataFrame, first_day: datetime.date = datetime.date(2021, 12, 1), weeks: int = 16
) -> DataFrame:
    """``borough, hour_start, pickups, forecast`` for every borough and clock hour of the month that begins on ``first_day``.

    The forecast is the mean of the same weekday and hour over the last
    ``weeks`` weeks before that day; it sees no later trip.  Only trips of the
    month's year count, and hours without trips count as zero.
    """
    start = F.lit(first_day)
    # At most one row for each zone and hour of a year reaches the join.
    per_zone = trips.where(in_year(PICKUP, first_day.year)).groupBy(
        F.to_date(PICKUP).alias("day"), F.hour(PICKUP).alias("hour"), "pu_location_id"
    ).agg(F.count("*").alias("n"))
    hourly = with_borough(per_zone, zones, "pu_location_id", "borough").where(F.col("day") >= F.date_sub(start, 7 * weeks))
    in_month = F.col("day") >= start
    known = hourly.where(~in_month).groupBy("borough", F.dayofweek("day").alias("weekday"), "hour").agg((F.sum("n") / weeks).alias("usual"))
    seen = hourly.where(in_month & (F.col("day") <= F.last_day(start))).groupBy("borough", "day", "hour").agg(F.sum("n").alias("pickups"))
    unknown = zones.sparkSession.createDataFrame([("Unknown",)], "borough string")
    hours = (
        zones.select(F.coalesce("borough", F.lit("Unknown")).alias("borough")).union(unknown).distinct()
        .withColumn("day", F.explode(F.sequence(start, F.last_day(start), F.expr("interval 1 day"))))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23)))).withColumn("weekday", F.dayofweek("day"))
    )
    begins = F.make_timestamp_ntz(F.year("day"), F.month("day"), F.dayofmonth("day"), F.col("hour"), F.lit(0), F.lit(0))
    return hours.join(seen, ["borough", "day", "hour"], "left").join(known, ["borough", "weekday", "hour"], "left").select(
        "borough", begins.alias("hour_start"), F.coalesce("pickups", F.lit(0)).alias("pickups"), F.coalesce("usual", F.lit(0.0)).alias("forecast")
    )
