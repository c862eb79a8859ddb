"""Wall-clock arithmetic inside a clock change (the session is in New York), and small output contracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loglens.functions import time
from loglens.operators import events, levels
from loglens.sinks.files import write_single_csv

GAP = "TIMESTAMP_NTZ'2024-03-10 01:50:00'", "TIMESTAMP_NTZ'2024-03-10 02:30:00.5'"


def test_durations_and_hours_across_the_missing_hour(spark):
    a, b = map(F.expr, GAP)
    row = spark.range(1).select(
        time.seconds_between(a, b), time.seconds_between(b, a), time.minutes_between(a, b), time.hour_start(b),
        time.instant_utc_date(time.wall_clock_instant(b)), time.seconds_between(F.lit(None).cast("timestamp_ntz"), b),
    ).first()
    assert tuple(row) == (2400, -2400, 2400.5 / 60, dt.datetime(2024, 3, 10, 2), dt.date(2024, 3, 10), None)


def test_split_paths_may_hold_line_separators(spark):
    value = "24/03/10 02:30:00 INFO HadoopRDD: Input split: hdfs:/a b\u0085c:7+9\r"
    found = spark.createDataFrame([(value,)], "value string").select(F.regexp_extract("value", events.INPUT_SPLIT, 2))
    assert found.first()[0] == "7"


def test_copies_of_a_row_are_sampled_apart(spark):
    copies = spark.range(2000).select(F.lit("f").alias("file_path"), F.lit(1).alias("line_no"), F.lit("v").alias("value"))
    assert 800 < levels.sample_fraction(copies, fraction=0.5, seed=1).count() < 1200


def test_csv_rows_keep_their_order(spark, tmp_path):
    path = write_single_csv(spark.range(500).repartition(7), str(tmp_path / "out"), ["id"])
    (part,) = (tmp_path / "out").glob("*.csv")
    assert part.read_text().split() == ["id", *map(str, range(500))] and path
