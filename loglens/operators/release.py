"""Log lines made fit for sharing: host names replaced by numbers."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.ranking import global_rank


def mask_hosts(lines: DataFrame, domain: str = "grid.invalid") -> DataFrame:
    """``file_path, line_no, value, masked``: each different line with its host names as ``host-N``.

    A host name is a run of ASCII letters, digits, dots and hyphens that ends in
    the domain, in any case.  N is its place among all names of the table in byte
    order, so equal names keep equal masks everywhere.  Names are numbered over
    the cluster and joined to their places in the lines; a line is put together
    again from its masks and the text between them.
    """
    # A match begins where a run begins, which also keeps long runs linear.
    host = F.lit(rf"(?i)(?<![A-Za-z0-9.-])[A-Za-z0-9.-]+\.{re.escape(domain)}")
    distinct = lines.select("file_path", "line_no", "value").dropDuplicates(["file_path", "line_no"])
    named = lines.where(F.instr(F.lower("value"), f".{domain.lower()}") > 0)
    places = (
        named.select("file_path", "line_no", F.posexplode(F.regexp_extract_all("value", host, F.lit(0))).alias("place", "host"))
        .withColumn("host", F.lower("host")).distinct()
    )
    numbers = global_rank(places.select("host").distinct(), [F.col("host")], "number")
    masks = (
        places.join(numbers, "host").groupBy("file_path", "line_no")
        .agg(F.array_sort(F.collect_list(F.struct("place", "number"))).alias("masks"))
    )
    between = F.split("value", host, -1)
    shown = F.transform(between, lambda text, i: F.concat(text, F.coalesce(F.concat(F.lit("host-"), F.get("masks", i)["number"]), F.lit(""))))
    return distinct.join(masks, ["file_path", "line_no"], "left").select(
        "file_path", "line_no",
        F.when(F.col("masks").isNull(), F.col("value")).otherwise(F.array_join(shown, "")).alias("value"),
        F.when(F.col("masks").isNull(), 0).otherwise(F.size("masks")).alias("masked"),
    )
