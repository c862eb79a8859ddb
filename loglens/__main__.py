"""Command line for the batch jobs: ``python -m loglens <job> ...`` (or ``spark-submit loglens/__main__.py <job> ...``).

Jobs:

- ``log-levels --logs PATH --out DIR``: level counts, sample and summary from raw log folders.
- ``cluster-usage --logs PATH --out DIR``: application timeline, cluster summary and report.
- ``duration-profile --timeline CSV --out DIR``: duration histogram and density from a saved timeline.
- ``daily-trips --trips PATH [PATH ...] --out DIR [--year 2021]``: daily trip metrics and summary; with
  ``--months FIRST LAST`` the one PATH is a template such as ``trips/yellow_{ym}.parquet``.
- ``audit-trips --trips TEMPLATE [--year 2021]``: which monthly files are missing or damaged.
- ``ingest --logs DIR --store DIR``: add log files not yet ingested to a parsed line table, with their line numbers.

``--logs`` takes folders or globs of raw text logs; ``--lines-table`` may be
given instead to read a Parquet line table (``file_path, line_no, value``).
The session comes from ``spark-submit`` (master, resources, and
``spark.checkpoint.dir``, which jobs need for their checkpoints).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    from loglens.sources.raw_lines import numbered_lines
    from loglens.sources.text_logs import scan_text_logs

    if args.lines_table:
        return spark.read.parquet(args.lines_table)
    if not args.logs:
        raise SystemExit("give --logs or --lines-table")
    if args.job != "ingest":
        return scan_text_logs(spark, args.logs)
    if len(args.logs) > 1:
        raise SystemExit("ingest takes one --logs folder: files are known by their path below it")
    # The line table keeps its line numbers as int.
    return numbered_lines(spark, args.logs[0]).withColumn("line_no", F.col("line_no").cast("int"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="loglens", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("log-levels", "cluster-usage", "ingest"):
        p = sub.add_parser(name)
        p.add_argument("--logs", nargs="*", help="raw log folders or globs")
        p.add_argument("--lines-table", help="Parquet table of log lines instead of raw logs")
        if name == "ingest":
            p.add_argument("--store", required=True, help="root folder of the parsed line table")
        else:
            p.add_argument("--out", required=True, help="output folder (must not exist)")
    p = sub.add_parser("duration-profile")
    p.add_argument("--timeline", required=True, help="timeline CSV written by cluster-usage")
    p.add_argument("--out", required=True)
    p = sub.add_parser("daily-trips")
    p.add_argument("--trips", nargs="+", required=True, help="Parquet files or folders of trips")
    p.add_argument("--out", required=True)
    p.add_argument("--months", nargs=2, metavar=("FIRST", "LAST"), help="read the files of these months, as YYYY-MM")
    p.add_argument("--year", type=int, default=2021)
    p = sub.add_parser("audit-trips")
    p.add_argument("--trips", required=True, help="path with {ym} where the month stands")
    p.add_argument("--year", type=int, default=2021)
    args = parser.parse_args(argv)

    from loglens.plans import incremental, jobs
    from loglens.sources import trip_files

    spark = SparkSession.builder.appName(f"loglens-{args.job}").getOrCreate()
    if args.job == "log-levels":
        jobs.log_level_job(spark, _lines(spark, args), args.out).show(truncate=False)
    elif args.job == "cluster-usage":
        jobs.cluster_usage_job(spark, _lines(spark, args), args.out)
    elif args.job == "duration-profile":
        jobs.duration_profile_job(spark, args.timeline, args.out)
    elif args.job == "daily-trips":
        paths = args.trips
        if args.months:
            paths = trip_files.monthly_paths(args.trips[0], trip_files.month_range(*args.months))
        jobs.daily_trip_summary_job(spark, trip_files.read_month_files(spark, paths), args.out, year=args.year)
    elif args.job == "audit-trips":
        trip_files.delivery_audit(spark, args.trips, args.year).show(1000, truncate=False)
    elif args.job == "ingest":
        batch = incremental.LineStore(spark, args.store).ingest(_lines(spark, args))
        print(f"ingested batch {batch}" if batch else "nothing new to ingest")
    return 0


if __name__ == "__main__":
    sys.exit(main())
