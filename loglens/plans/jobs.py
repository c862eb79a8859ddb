"""End-to-end batch jobs: log levels, cluster usage, duration profiles and
daily trip summaries.

Each job reads its input once, computes its small aggregates, saves them
durably and writes its files into an output folder it is given (which must
not exist yet).  Intermediate aggregates that feed several outputs are
checkpointed to the shared folder (``spark.checkpoint.dir``) rather than
cached, so losing an executor half-way does not force a rescan of the logs.
Each job returns its main table as a DataFrame read back from what it wrote.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import daily, distributions, levels, reports, usage
from loglens.session import ensure_checkpoint_dir
from loglens.sinks.files import write_lines, write_single_csv
from loglens.sources.results import (
    LEVEL_COUNTS_SCHEMA,
    read_result_csv,
    read_timeline,
)


@dataclass(frozen=True)
class LogLevelPaths:
    counts: str
    sample: str
    summary: str


def log_level_job(
    spark: SparkSession, lines: DataFrame, out_dir: str, sample_size: int = 10, seed: int = 42
) -> DataFrame:
    """Count lines per level, keep a random sample, write counts, sample and summary.

    ``lines`` needs a ``value`` column (``scan_text_logs`` or the line table).
    One scan counts every level including the no-level group; totals and
    shares are derived from that handful of rows.  A second, top-k pass picks
    the sample.  Returns ``log_level, count`` (levelled lines only).
    """
    ensure_checkpoint_dir(spark)
    paths = LogLevelPaths(f"{out_dir}/counts.csv", f"{out_dir}/sample.csv", f"{out_dir}/summary.txt")
    counts_all = levels.level_counts(lines, keep_unlevelled=True).checkpoint()
    counts = counts_all.where(F.col("log_level") != "")
    write_single_csv(counts, paths.counts, order=[F.col("count").desc(), F.col("log_level").asc()])
    write_single_csv(levels.sample_entries(lines, n=sample_size, seed=seed), paths.sample)
    report = reports.level_report(levels.totals_from_counts(counts_all), levels.percentages_from_counts(counts))
    write_lines(report, paths.summary)
    return read_result_csv(spark, paths.counts, LEVEL_COUNTS_SCHEMA)


def cluster_usage_job(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Build the application timeline and write it, the cluster summary and a report.

    ``lines`` needs ``file_path`` and ``value``.  The timeline (one row per
    application) is checkpointed once and feeds all three outputs.  Returns
    the timeline read back from its CSV.
    """
    ensure_checkpoint_dir(spark)
    timeline = usage.application_timeline(lines).checkpoint()
    timeline_path = write_single_csv(timeline, f"{out_dir}/timeline.csv", order=["cluster_id", "application_id"])
    summary = usage.cluster_summary(timeline)
    write_single_csv(summary.drop("rank"), f"{out_dir}/cluster_summary.csv", order=["rank"])
    write_lines(reports.usage_report(usage.usage_totals(timeline), summary), f"{out_dir}/stats.txt")
    return read_timeline(spark, timeline_path)


def duration_profile_job(spark: SparkSession, timeline_csv: str, out_dir: str) -> DataFrame:
    """Profile positive application durations from a saved timeline, without the logs.

    Writes the shared-bin histogram and the per-cluster density; returns the
    histogram.
    """
    durations = usage.application_duration(read_timeline(spark, timeline_csv))
    hist = distributions.duration_histogram(durations)
    write_single_csv(hist, f"{out_dir}/duration_histogram.csv", order=["cluster_id", "bin"])
    write_single_csv(distributions.duration_kde(durations), f"{out_dir}/duration_density.csv",
                     order=["cluster_id", "grid_index"])
    return hist


def daily_trip_summary_job(
    spark: SparkSession, trips: DataFrame, out_dir: str, year: int = 2021, accuracy: int = 100_000
) -> DataFrame:
    """Six metrics per pickup day of ``year``, latest day first, written as CSV.

    Also writes a summary with the rows read, rows in the year, days with
    data, the real date range, total trips and mean trips per day.  Returns
    the daily table (checkpointed, so it is not recomputed from the trips).
    """
    ensure_checkpoint_dir(spark)
    per_day = daily.daily_trip_metrics(trips, year=year, accuracy=accuracy).checkpoint()
    write_single_csv(per_day, f"{out_dir}/daily_averages.csv",
                     order=[F.col(c).desc() for c in daily.DAY_KEYS])
    totals = daily.period_totals(per_day)
    # Counting all rows reads no column; those of the year are the trips of its days.
    lines = _summary_lines(trips.agg(F.count(F.lit(1)).alias("total_rows")), totals, year)
    write_lines(lines, f"{out_dir}/summary.txt")
    return daily.latest_first(per_day)


def _summary_lines(counts: DataFrame, totals: DataFrame, year: int) -> DataFrame:
    k = "_one"
    both = counts.withColumn(k, F.lit(1)).join(F.broadcast(totals.withColumn(k, F.lit(1))), k)
    items = [
        F.format_string("Total rows read: %d", "total_rows"),
        F.format_string(f"Rows with pickup in {year}: %d", "total_trips"),
        F.format_string("Days with data: %d", "days"),
        F.concat(F.lit("Date range: "), F.coalesce(F.col("first_date").cast("string"), F.lit("none")),
                 F.lit(" to "), F.coalesce(F.col("last_date").cast("string"), F.lit("none"))),
        F.concat(F.lit("Total trips: "), F.format_number("total_trips", 0)),
        F.concat(F.lit("Average daily trips: "),
                 F.coalesce(F.format_number("mean_trips_per_day", 0), F.lit("nan"))),
    ]
    return both.select(F.posexplode(F.array(*items)).alias("i", "line")).select(
        (F.col("i") + 1).cast("int").alias("line_no"), "line"
    )
