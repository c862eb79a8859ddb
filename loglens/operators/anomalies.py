"""Containers whose logs are unlike those of comparable containers.

Comparable are containers of one cluster and role.  Lines are reduced to their
templates, and a template weighs the more, the fewer of the containers have it;
one that nearly all have weighs where it is missing.  No list of words is
involved, so trouble shows that no level or known message reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import logs, patterns

_FEW = 20.0  # keeps very short logs from standing out by a single line


def container_anomalies(lines: DataFrame) -> DataFrame:
    """One row for each log file: how far its lines are from those of its peers.

    ``file_path, cluster_id, role, peers, lines, score, excess, template,
    template_lines, template_peers``.  ``score`` is the mean weight of the file's
    templates and of those it lacks; ``excess`` is the score above the median of
    its peers, so the strangest container has the largest.  ``template`` is the one
    that adds most to the score, with its lines in the file and the number of
    peers that have it.  Repeated deliveries count once.  Every step aggregates
    per file and template, so a large file is spread over tasks.
    """
    role = F.when(logs.container_id() == "", "other").when(
        logs.container_part("file_path", 4) == patterns.MASTER_CONTAINER, "master"
    ).otherwise("executor")
    found = (
        lines.select("file_path", "line_no", logs.message_template().alias("template"))
        .dropDuplicates(["file_path", "line_no"])
        .groupBy("file_path", "template").agg(F.count("*").alias("n"))
    )
    found = found.withColumns({"cluster_id": logs.cluster_id(), "role": role})
    groups = ["cluster_id", "role"]
    files = found.groupBy("file_path", *groups).agg(F.sum("n").alias("lines"), F.sum(F.log2(F.col("n") + 1)).alias("size"))
    peers = files.groupBy(*groups).agg(F.count("*").alias("peers"))
    shared = found.groupBy(*groups, "template").agg(F.count("*").alias("having")).join(peers, groups)
    # How surprising it is to have the template, and to lack it: bits squared, so that one line
    # no other container has outweighs several that a few have.
    weights = shared.select(
        *groups, "template", "having", "peers",
        (F.log2((F.col("peers") + 1) / F.col("having")) ** 2).alias("weight"),
        (F.log2((F.col("peers") + 1) / (F.col("peers") + 1 - F.col("having"))) ** 2).alias("lack"),
    )
    expected = weights.groupBy(*groups).agg(F.sum(F.when(F.col("having") > 0.9 * F.col("peers"), F.col("lack")).otherwise(0)).alias("expected"))
    strange = F.log2(F.col("n") + 1) * F.col("weight")
    sums = found.join(weights, [*groups, "template"]).groupBy("file_path").agg(
        F.sum(strange).alias("strange"),
        F.sum(F.when(F.col("having") > 0.9 * F.col("peers"), F.col("lack")).otherwise(0)).alias("present"),
        F.max(F.struct(strange.alias("by"), "template", "n", "having")).alias("top"),
    )
    missing = F.greatest(F.col("expected") - F.col("present"), F.lit(0.0))
    scored = (
        files.join(sums, "file_path").join(expected, groups).join(peers, groups)
        .withColumn("score", (F.col("strange") + missing) / (F.col("size") + _FEW))
    )
    usual = scored.groupBy(*groups).agg(F.percentile_approx("score", 0.5).alias("usual"))
    return scored.join(usual, groups).select(
        "file_path", *groups, "peers", "lines", "score", (F.col("score") - F.col("usual")).alias("excess"),
        "top.template", F.col("top.n").alias("template_lines"), F.col("top.having").alias("template_peers"),
    )
