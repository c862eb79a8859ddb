"""Percentiles of fares over any range of days, from small saved summaries.

A summary is a KLL sketch for each pickup day and delivering month.  Sketches of
a range are merged when it is asked for; the trips are not read again.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.daily import PICKUP
from loglens.sinks.files import write_table

_SIZE = 2000  # of a sketch: a rank is off by about 0.2 %
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def save_fare_sketches(trips: DataFrame, path: str) -> str:
    """Write ``day, source_month, trips, fares`` below a new folder; trips without a pickup time drop out."""
    sketches = trips.where(F.col(PICKUP).isNotNull()).groupBy(F.to_date(PICKUP).alias("day"), "source_month").agg(
        F.count("*").alias("trips"), F.kll_sketch_agg_double("fare_amount", F.lit(_SIZE)).alias("fares")
    )
    return write_table(sketches, path)


def fare_quantiles(spark: SparkSession, path: str, ranges: Sequence[tuple[date, date]]) -> DataFrame:
    """``first_day, last_day, trips, p50, p95, p99`` for each range, both days included.

    ``trips`` is exact; a percentile is one of the range's fares, NULL if it has none.
    """
    asked = spark.createDataFrame(sorted(set(ranges)), "first_day date, last_day date")
    days = asked.select("*", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    merged = (
        days.join(spark.read.parquet(path), "day").groupBy("first_day", "last_day")
        .agg(F.sum("trips").alias("trips"), F.kll_merge_agg_double("fares", F.lit(_SIZE)).alias("fares"))
    )
    some = F.kll_sketch_get_n_double("fares") > 0
    return asked.join(merged, ["first_day", "last_day"], "left").select(
        "first_day", "last_day", F.coalesce("trips", F.lit(0)).alias("trips"),
        *[F.when(some, F.kll_sketch_get_quantile_double("fares", F.lit(q))).alias(name) for name, q in QUANTILES.items()],
    )


def calendar_ranges(year: int) -> list[tuple[date, date]]:
    """Every month, every quarter and the whole of a year."""
    begins = [date(year, m, 1) for m in range(1, 13)] + [date(year + 1, 1, 1)]
    spans = [(i, i + n) for n in (1, 3, 12) for i in range(0, 12, n)]
    return [(begins[a], date.fromordinal(begins[b].toordinal() - 1)) for a, b in spans]
