"""Text reports as ordered lines: ``line_no int, line string``.

Reports are built from small aggregates (totals, one row per level, cluster
or day) with ``format_string`` and ``format_number``, so formatting runs in
the JVM and nothing is collected to the driver to be printed.  Writers turn
the lines into a text file in ``line_no`` order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _lines(*parts: tuple[int, Column]) -> Column:
    return F.explode(F.array(*[F.struct(F.lit(i).alias("line_no"), c.alias("line")) for i, c in parts]))


def _unpack(df: DataFrame) -> DataFrame:
    return df.select(F.col("l.line_no").cast("int").alias("line_no"), F.col("l.line").alias("line"))


def level_report(totals: DataFrame, percentages: DataFrame) -> DataFrame:
    """Totals, a blank line, a heading, then one aligned line per level.

    Example level line: ``'  INFO  :   27389482 ( 99.92%)'``.
    """
    head = _unpack(
        totals.select(
            _lines(
                (1, F.format_string("Total log lines processed: %d", "total_lines")),
                (2, F.format_string("Total lines with log levels: %d", "levelled_lines")),
                (3, F.format_string("Unique log levels found: %d", "distinct_levels")),
                (4, F.lit("")),
                (5, F.lit("Log level distribution:")),
            ).alias("l")
        )
    )
    # One row per level (at most four): a single small window.
    order = Window.orderBy(F.col("count").desc(), F.col("log_level").asc())
    body = percentages.select(
        (F.row_number().over(order) + 5).cast("int").alias("line_no"),
        F.format_string("  %-5s : %10d (%6.2f%%)", "log_level", "count", F.round("percent", 2)).alias("line"),
    )
    return head.unionByName(body)


def usage_report(totals: DataFrame, summary: DataFrame) -> DataFrame:
    """Totals, a blank line, a heading, then every cluster busiest first."""
    head = _unpack(
        totals.select(
            _lines(
                (1, F.format_string("Total unique clusters: %d", "total_clusters")),
                (2, F.format_string("Total applications: %d", "total_applications")),
                (3, F.format_string("Average applications per cluster: %.2f", F.round("avg_apps_per_cluster", 2))),
                (4, F.lit("")),
                (5, F.lit("Most heavily used clusters:")),
            ).alias("l")
        )
    )
    body = summary.select(
        (F.col("rank") + 5).cast("int").alias("line_no"),
        F.format_string("  Cluster %s: %d applications", "cluster_id", "num_applications").alias("line"),
    )
    return head.unionByName(body)


def _money(c: str) -> Column:
    return F.when(F.col(c).isNull() | F.isnan(c), F.lit("$nan")).otherwise(
        F.format_string("$%.2f", F.round(c, 2))
    )


def daily_top5_report(daily: DataFrame, days: int = 5) -> DataFrame:
    """Eight lines per day for the ``days`` latest days, latest first."""
    keys = [F.col("dt_year").desc(), F.col("dt_month").desc(), F.col("dt_day").desc()]
    top = daily.orderBy(*keys).limit(days)
    # At most ``days`` rows reach this window.
    ranked = top.withColumn("_r", F.row_number().over(Window.orderBy(*keys)))
    distance = F.when(F.col("mean_trip_distance").isNull(), F.lit("nan")).otherwise(
        F.format_string("%.2f", F.round("mean_trip_distance", 2))
    )
    passengers = F.when(F.col("mean_passenger_count").isNull(), F.lit("nan")).otherwise(
        F.format_string("%d", "mean_passenger_count")
    )
    per_day = [
        F.format_string("Year: %d, Month: %02d, Day: %02d", "dt_year", "dt_month", "dt_day"),
        F.concat(F.lit("  Trips: "), F.format_number("num_trips", 0)),
        F.concat(F.lit("  Avg Distance: "), distance, F.lit(" miles")),
        F.concat(F.lit("  Max MTA Tax: "), _money("max_mta_tax")),
        F.concat(F.lit("  95th Percentile Fare: "), _money("q95_fare_amount")),
        F.concat(F.lit("  Min Tip: "), _money("min_tip_amount")),
        F.concat(F.lit("  Avg Passengers: "), passengers),
        F.lit("-" * 40),
    ]
    exploded = ranked.select("_r", F.posexplode(F.array(*per_day)).alias("k", "line"))
    return exploded.select(
        ((F.col("_r") - 1) * len(per_day) + F.col("k") + 1).cast("int").alias("line_no"), "line"
    )
