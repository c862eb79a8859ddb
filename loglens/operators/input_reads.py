"""How much of each input file was read more than once, to choose what to cache."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import logs
from loglens.operators import oracle_sql as q
from loglens.operators.events import _IS, INPUT_SPLIT, _group, event_lines
from loglens.operators.ranking import running_total
from loglens.session import ensure_checkpoint_dir


def input_reread_volume(lines: DataFrame) -> DataFrame:
    """Per input location: splits, applications, bytes read, bytes covered by any split, and bytes read again.

    A running count of open splits over the offsets where they begin and end
    says where a covered stretch begins (from none to some) and ends; the
    count runs over several tasks for a location that is read very often.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    splits = event_lines(lines, "Input split: ", INPUT_SPLIT).select(
        _group(INPUT_SPLIT, 1, None).alias("location"), logs.application_id().alias("application_id"),
        _group(INPUT_SPLIT, 2).alias("start"), _group(INPUT_SPLIT, 3).alias("length"),
    ).groupBy("location", "application_id", "start", "length").agg(F.count("*").alias("times")).checkpoint()
    edges = F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
        F.struct((F.col("start") + F.col("length")).alias("at"), F.lit(-1).alias("change")),
    ))
    changes = (
        splits.where("length > 0").select("location", edges.alias("edge"))
        .groupBy("location", F.col("edge.at").alias("at")).agg(F.sum("edge.change").alias("change")).where("change != 0")
    )
    at = F.col("at").cast("decimal(38,0)")
    bounds = F.when(F.col("open") == 0, at).when(F.col("open") == F.col("change"), -at)
    covered = running_total(changes, "location", [F.col("at")], "change", "open").groupBy("location").agg(
        F.sum(bounds).cast("long").alias("covered")
    )
    read = splits.groupBy("location").agg(
        F.sum("times").alias("splits"), F.count_distinct("application_id").alias("applications"),
        F.sum(F.col("length") * F.col("times")).alias("bytes_read"),
    )
    distinct = F.coalesce("covered", F.lit(0))
    return read.join(covered, "location", "left").select(
        "location", "splits", "applications", "bytes_read", distinct.alias("distinct_bytes"), (F.col("bytes_read") - distinct).alias("reread_bytes")
    )


INPUT_REREAD_VOLUME_SQL = f"""
WITH s AS (
  SELECT DISTINCT file_path, line_no, {q.APPLICATION_ID} AS application_id, regexp_extract(value, '{_IS}', 1) AS location,
         CAST(regexp_extract(value, '{_IS}', 2) AS BIGINT) AS start, CAST(regexp_extract(value, '{_IS}', 3) AS BIGINT) AS length
  FROM container_log_lines WHERE regexp_matches(value, '{_IS}')),
w AS (SELECT *, coalesce(max(start + length) OVER (PARTITION BY location ORDER BY start, length, file_path, line_no
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS reached FROM s)
SELECT location, count(*) AS splits, count(DISTINCT application_id) AS applications, CAST(sum(length) AS BIGINT) AS bytes_read,
       CAST(sum(greatest(start + length - greatest(start, reached), 0)) AS BIGINT) AS distinct_bytes,
       CAST(sum(length) - sum(greatest(start + length - greatest(start, reached), 0)) AS BIGINT) AS reread_bytes
FROM w GROUP BY 1
"""
