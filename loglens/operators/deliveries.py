"""Log lines received, held against the storage listing; and how well cached blocks were reused."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import logs


def delivery_reconciliation(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """One row for each file with lines or listed as a log: bytes listed and received, repeated rows, missing lines.

    A line counts once with its UTF-8 bytes and one for its newline, however
    often it was sent; lines are missing where numbers are.
    """
    once = lines.groupBy("file_path", "line_no").agg(F.count("*").alias("rows"), F.max(F.octet_length("value")).alias("size"))
    received = once.groupBy("file_path").agg(
        F.sum(F.col("size") + 1).alias("received"), F.sum(F.col("rows") - 1).alias("repeated"),
        (F.max("line_no") - F.count("*")).cast("long").alias("missing"),
    )
    listed, got = F.col("listed_bytes"), F.coalesce("received", F.lit(0))
    status = F.when(listed.isNull(), "unlisted").when(got == listed, "complete").when(got < listed, "incomplete").otherwise("oversized")
    return (
        received.join(listing.select("file_path", F.col("size_bytes").alias("listed_bytes")), "file_path", "full_outer")
        .where(F.col("received").isNotNull() | F.col("file_path").endswith(".log"))
        .select(
            "file_path", "listed_bytes", got.alias("received_bytes"), F.coalesce("repeated", F.lit(0)).alias("repeated_rows"),
            F.coalesce("missing", F.lit(0)).alias("missing_lines"), status.alias("status"),
        )
    )


_STORED = r"Block rdd_([0-9]+)_([0-9]+) stored as "
_FOUND = r"Found block rdd_([0-9]+)_([0-9]+) "


def cache_efficiency(lines: DataFrame) -> DataFrame:
    """Per application and cached dataset: blocks stored and found again, the share found, and blocks never reused."""
    def seen(pattern: str, hit: int):
        part = [F.regexp_extract("value", pattern, i).try_cast("long") for i in (1, 2)]
        return F.struct(part[0].alias("rdd_id"), part[1].alias("block"), F.lit(hit).alias("hit"))

    events = (
        lines.where(F.contains("value", F.lit("lock rdd_")))
        .select("file_path", "line_no", F.explode(F.array(seen(_STORED, 0), seen(_FOUND, 1))).alias("e"))
        .where("e.rdd_id IS NOT NULL").distinct()
    )
    blocks = events.groupBy(logs.application_id().alias("application_id"), "e.rdd_id", "e.block").agg(
        F.count_if(F.col("e.hit") == 0).alias("stores"), F.count_if(F.col("e.hit") == 1).alias("hits")
    )
    unused = F.count_if((F.col("stores") > 0) & (F.col("hits") == 0))
    sums = blocks.groupBy("application_id", "rdd_id").agg(F.sum("stores").alias("stores"), F.sum("hits").alias("hits"), unused.alias("unused_blocks"))
    ratio = F.col("hits") / (F.col("stores") + F.col("hits"))
    return sums.select("application_id", "rdd_id", "stores", "hits", ratio.alias("hit_ratio"), "unused_blocks")


DELIVERY_RECONCILIATION_SQL = """
WITH o AS (SELECT file_path, line_no, count(*) AS n, max(strlen(value)) AS size FROM container_log_lines GROUP BY 1, 2),
r AS (SELECT file_path, sum(size + 1) AS bytes, sum(n - 1) AS repeated, max(line_no) - count(*) AS missing FROM o GROUP BY 1)
SELECT file_path, size_bytes AS listed_bytes, CAST(coalesce(bytes, 0) AS BIGINT) AS received_bytes,
       CAST(coalesce(repeated, 0) AS BIGINT) AS repeated_rows, CAST(coalesce(missing, 0) AS BIGINT) AS missing_lines,
       CASE WHEN size_bytes IS NULL THEN 'unlisted' WHEN coalesce(bytes, 0) = size_bytes THEN 'complete'
            WHEN coalesce(bytes, 0) < size_bytes THEN 'incomplete' ELSE 'oversized' END AS status
FROM r FULL JOIN log_file_listing USING (file_path) WHERE bytes IS NOT NULL OR file_path LIKE '%.log'
"""

CACHE_EFFICIENCY_SQL = f"""
WITH d AS (SELECT DISTINCT file_path, line_no, value FROM container_log_lines WHERE contains(value, 'lock rdd_')),
e AS (SELECT regexp_extract(file_path, 'application_[0-9]+_[0-9]+', 0) AS application_id, regexp_extract(value, p, 1) AS rdd,
             regexp_extract(value, p, 2) AS block, hit
      FROM d, (VALUES ('{_STORED}', 0), ('{_FOUND}', 1)) AS v(p, hit) WHERE regexp_matches(value, p)),
b AS (SELECT application_id, CAST(rdd AS BIGINT) AS rdd_id, block, count(*) FILTER (hit = 0) AS s, count(*) FILTER (hit = 1) AS h
      FROM e GROUP BY 1, 2, 3)
SELECT application_id, rdd_id, CAST(sum(s) AS BIGINT) AS stores, CAST(sum(h) AS BIGINT) AS hits, sum(h) / sum(s + h) AS hit_ratio,
       count(*) FILTER (s > 0 AND h = 0) AS unused_blocks
FROM b GROUP BY 1, 2
"""
