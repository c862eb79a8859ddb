"""Connected components, for any table of links and for applications and hosts.

Components are found by alternating star operations on the distinct links: a
large-star step points every node's larger neighbours at the smallest node it
knows, a small-star step does the same for its smaller neighbours.  Each
round roughly squares the distance a label travels, so long chains need few
rounds, and there is no limit on their number.  Minima are aggregated before
the shuffle, so a node with very many links is one small row per task; the
join back to its links is an ordinary join, which adaptive execution splits.
Every round is checkpointed to the shared folder: the lineage stays short and
a lost executor repeats one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import logs
from loglens.operators.events import host_mentions
from loglens.session import ensure_checkpoint_dir


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node, component``: every linked node with the smallest node it can reach.

    ``left`` and ``right`` name two columns of one orderable type.  Links with
    a NULL end are ignored; a node linked only to itself is its own component.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    stars = (
        links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct().checkpoint()
    )
    nodes = stars.select(F.explode(F.array("hi", "lo")).alias("node")).distinct()
    stars = stars.where("hi <> lo")
    before = None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        stars = _small_star(_large_star(stars)).checkpoint()
    return nodes.join(stars.withColumnRenamed("hi", "node"), "node", "left").select(
        "node", F.coalesce("lo", "node").alias("component")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node around it."""
    both = edges.select(
        F.explode(F.array(F.struct(F.col("hi").alias("u"), F.col("lo").alias("v")),
                          F.struct(F.col("lo").alias("u"), F.col("hi").alias("v")))).alias("e")
    ).select("e.u", "e.v")
    smallest = both.groupBy("u").agg(F.min("v").alias("m"))
    return (
        both.join(smallest, "u")
        .where("v > u")
        .select(F.col("v").alias("hi"), F.least("m", "u").alias("lo"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    return (
        edges.join(smallest, "hi")
        .select(F.explode(F.array("hi", "lo")).alias("hi"), F.col("m").alias("lo"))
        .where("hi <> lo")
        .distinct()
    )


def application_host_edges(lines: DataFrame) -> DataFrame:
    """Distinct ``application_id, host`` pairs from launch and task start lines."""
    return (
        host_mentions(lines)
        .select(logs.application_id().alias("application_id"), "host")
        .distinct()
    )


def host_application_components(lines: DataFrame) -> DataFrame:
    """``application_id, component, component_apps, component_hosts``.

    The component is named after its smallest application id.  The log is read
    once: the distinct edges are checkpointed and everything else uses them.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    edges = application_host_edges(lines).checkpoint()
    # A leading 0 or 1 keeps the two kinds of name apart and applications first.
    found = connected_components(
        edges.select(F.concat(F.lit("0"), "application_id").alias("a"), F.concat(F.lit("1"), "host").alias("b"))
    ).checkpoint()
    sizes = found.groupBy("component").agg(
        F.count_if(F.col("node").startswith("0")).alias("component_apps"),
        F.count_if(F.col("node").startswith("1")).alias("component_hosts"),
    )
    return (
        found.where(F.col("node").startswith("0"))
        .join(sizes, "component")
        .select(
            F.expr("substring(node, 2)").alias("application_id"),
            F.expr("substring(component, 2)").alias("component"),
            "component_apps",
            "component_hosts",
        )
    )
