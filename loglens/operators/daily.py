"""Daily trip summaries: six metrics per pickup day, row counts and period totals.

The year filter is a half-open range on the raw pickup column, so the
Parquet reader skips row groups outside the year and Catalyst reads only the
six columns the metrics use.  One ``groupBy`` on the date parts computes all
metrics in a single pass with partial aggregation; the 95th percentile is a
bounded-size quantile sketch (or, on request, the exact nearest-rank value,
whose state is one counter per distinct fare).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.time import in_year

PICKUP = "tpep_pickup_datetime"
DAY_KEYS = ["dt_year", "dt_month", "dt_day"]
DAILY_COLUMNS = DAY_KEYS + [
    "num_trips",
    "mean_trip_distance",
    "max_mta_tax",
    "q95_fare_amount",
    "min_tip_amount",
    "mean_passenger_count",
]


def with_date_parts(trips: DataFrame, ts: str = PICKUP) -> DataFrame:
    """Add ``dt_year``, ``dt_month``, ``dt_day`` of the pickup (wall-clock)."""
    return trips.withColumns(
        {
            "dt_year": F.year(ts).cast("int"),
            "dt_month": F.month(ts).cast("int"),
            "dt_day": F.dayofmonth(ts).cast("int"),
        }
    )


def trips_in_year(trips: DataFrame, year: int = 2021, ts: str = PICKUP) -> DataFrame:
    """Trips picked up in the calendar year; NULL pickups drop out."""
    return trips.where(in_year(ts, year))


def daily_trip_metrics(
    trips: DataFrame,
    year: int = 2021,
    exact_percentile: bool = False,
    percentile: float = 0.95,
    accuracy: int = 100_000,
) -> DataFrame:
    """One row per pickup day of ``year``: trips and five metrics.

    ``q95_fare_amount`` is the nearest-rank value at ``ceil(0.95 n)`` when
    ``exact_percentile``; otherwise ``percentile_approx`` with rank error at
    most ``n / accuracy``.
    """
    if exact_percentile:
        q = F.expr(f"percentile_disc({percentile}) WITHIN GROUP (ORDER BY fare_amount)")
    else:
        q = F.percentile_approx("fare_amount", percentile, accuracy)
    return (
        with_date_parts(trips_in_year(trips, year))
        .groupBy(*DAY_KEYS)
        .agg(
            F.count(F.lit(1)).alias("num_trips"),
            F.avg("trip_distance").alias("mean_trip_distance"),
            F.max("mta_tax").alias("max_mta_tax"),
            q.cast("double").alias("q95_fare_amount"),
            F.min("tip_amount").alias("min_tip_amount"),
            F.ceil(F.avg("passenger_count")).cast("bigint").alias("mean_passenger_count"),
        )
    )


def latest_first(daily: DataFrame) -> DataFrame:
    """Days sorted latest first (a distributed range sort)."""
    return daily.orderBy(*[F.col(c).desc() for c in DAY_KEYS])


def row_counts(trips: DataFrame, year: int = 2021, ts: str = PICKUP) -> DataFrame:
    """One row: ``total_rows`` and ``year_rows`` (pickups in the year), in one scan."""
    return trips.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(in_year(ts, year)).cast("bigint").alias("year_rows"),
    )


def period_totals(daily: DataFrame) -> DataFrame:
    """One row: days, first and last real date, total trips, mean trips per day."""
    date = F.make_date("dt_year", "dt_month", "dt_day")
    days = F.count(F.lit(1))
    total = F.coalesce(F.sum("num_trips"), F.lit(0)).cast("bigint")
    return daily.agg(
        days.alias("days"),
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
        total.alias("total_trips"),
        F.try_divide(total.cast("double"), days.cast("double")).alias("mean_trips_per_day"),
    )


def sql_trip_count(spark: SparkSession, trips: DataFrame, view: str = "taxi_trips", year: int = 2021) -> DataFrame:
    """Register ``trips`` as a temporary view and count its rows in SQL."""
    trips.createOrReplaceTempView(view)
    return spark.sql(
        f"""
        SELECT count(*) AS rows,
               count_if(tpep_pickup_datetime >= TIMESTAMP_NTZ '{year:04d}-01-01 00:00:00'
                        AND tpep_pickup_datetime < TIMESTAMP_NTZ '{year + 1:04d}-01-01 00:00:00') AS rows_2021
        FROM {view}
        """
    )


def schema_preview(df: DataFrame) -> DataFrame:
    """``ordinal, column_name, data_type, nullable``: one row per column of ``df``."""
    rows = [
        (i, f.name, f.dataType.simpleString(), True)
        for i, f in enumerate(df.schema.fields, start=1)
    ]
    return df.sparkSession.createDataFrame(
        rows, "ordinal int, column_name string, data_type string, nullable boolean"
    )



def top_k_days(daily: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` latest days of a daily table (a per-task top-k, not a full sort)."""
    return daily.orderBy(*[F.col(c).desc() for c in DAY_KEYS]).limit(k)


def first_rows(df: DataFrame, n: int = 5, order: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows of a table in a stated order (all columns when none given).

    A preview with a defined order is repeatable, unlike ``show()`` on an
    unordered table; it plans as a top-k over the whole table.
    """
    keys = order or df.columns
    return df.orderBy(*keys).limit(n)


_IN_2021 = "tpep_pickup_datetime >= TIMESTAMP '2021-01-01' AND tpep_pickup_datetime < TIMESTAMP '2022-01-01'"

DAILY_TRIP_METRICS_EXACT_SQL = f"""
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS dt_year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS dt_month,
       CAST(day(tpep_pickup_datetime) AS INTEGER) AS dt_day, count(*) AS num_trips,
       avg(trip_distance) AS mean_trip_distance, max(mta_tax) AS max_mta_tax,
       quantile_disc(fare_amount, 0.95) AS q95_fare_amount, min(tip_amount) AS min_tip_amount,
       CAST(ceil(avg(passenger_count)) AS BIGINT) AS mean_passenger_count
FROM taxi_trips WHERE {_IN_2021} GROUP BY 1, 2, 3
"""

TRIP_ROW_COUNTS_SQL = f"""
SELECT count(*) AS total_rows, count(*) FILTER (WHERE {_IN_2021}) AS year_rows FROM taxi_trips
"""

SQL_TRIP_COUNT_SQL = f"""
SELECT count(*) AS rows, count(*) FILTER (WHERE {_IN_2021}) AS rows_2021 FROM taxi_trips
"""

PERIOD_TOTALS_SQL = f"""
SELECT count(*) AS days, min(d) AS first_date, max(d) AS last_date, CAST(coalesce(sum(n), 0) AS BIGINT) AS total_trips,
       sum(n) / nullif(count(*), 0) AS mean_trips_per_day
FROM (SELECT CAST(tpep_pickup_datetime AS DATE) AS d, count(*) AS n FROM taxi_trips WHERE {_IN_2021} GROUP BY 1)
"""


FILTER_YEAR_SQL = f"SELECT * FROM taxi_trips WHERE {_IN_2021}"

DATE_PARTS_SQL = f"""
SELECT tpep_pickup_datetime, CAST(year(tpep_pickup_datetime) AS INTEGER) AS dt_year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS dt_month, CAST(day(tpep_pickup_datetime) AS INTEGER) AS dt_day
FROM taxi_trips WHERE {_IN_2021}
"""

DAILY_BASIC_METRICS_SQL = f"""
SELECT dt_year, dt_month, dt_day, num_trips, mean_trip_distance, max_mta_tax, min_tip_amount
FROM ({DAILY_TRIP_METRICS_EXACT_SQL})
"""

DAILY_CEIL_MEAN_SQL = f"SELECT dt_year, dt_month, dt_day, mean_passenger_count FROM ({DAILY_TRIP_METRICS_EXACT_SQL})"

TOP_K_DAYS_SQL = f"SELECT * FROM ({DAILY_TRIP_METRICS_EXACT_SQL}) ORDER BY 1 DESC, 2 DESC, 3 DESC LIMIT 20"

SCAN_PARQUET_FILES_SQL = "SELECT * FROM taxi_trips"
