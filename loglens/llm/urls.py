"""Allowing and blocking urls by host and path rules, with a sort-merge range join.

A rule fits its host, all subdomains, and every path that starts with its own.
With the host's labels reversed and the path behind them, the keys that a rule
fits form one interval for each host name.  A url gets a key for every
part of its host that has rules.  Keys, interval starts and interval ends are
then sorted together and swept once: intervals are nested or apart, so they
form a stack, and each start or end names the rule that is on top after it.
A key takes the rule named last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.common import shuffle_partitions

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_KEYS = 4096  # keys of one host swept together, about


def host_of(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; or empty."""
    return F.coalesce(F.translate(F.regexp_extract(F.col(url), _URL, 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; or empty."""
    return F.coalesce(F.regexp_extract(F.col(url), _URL, 2), F.lit(""))


def _key(host: Column, path: Column) -> Column:
    """Reversed host labels, then the path, as bytes."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("\0"), path).cast("binary")


def _boundaries(rules: DataFrame) -> DataFrame:
    """``rule_host, key, top``: interval starts and ends with the rule on top of the stack after each."""
    # The rule below another on the stack is that of the same host with the longest shorter path.
    shorter = rules.select(
        "rule_host", "rule_path", F.explode(F.sequence(F.lit(0), F.length("rule_path") - 1)).alias("n")
    ).where("n < length(rule_path)")
    below = (
        shorter.withColumn("prefix", F.expr("substring(rule_path, 1, n)"))
        .join(rules.select("rule_host", F.col("rule_path").alias("prefix"), F.col("top").alias("under")), ["rule_host", "prefix"])
        .groupBy("rule_host", "rule_path")
        .agg(F.max_by("under", "n").alias("under"))
    )
    key = _key(F.col("rule_host"), F.col("rule_path"))
    none = F.struct(F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    ends = rules.join(below, ["rule_host", "rule_path"], "left").select(
        "rule_host", F.concat(key, F.lit(b"\xff")).alias("key"), F.coalesce("under", none).alias("top")
    )
    return rules.select("rule_host", key.alias("key"), "top").union(ends)


def judge(pages: DataFrame, rules: DataFrame, url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host, path, rule, verdict``.

    ``rules`` has ``rule`` (host and path, like ``example.org/es/``) and
    ``verdict``.  Of the rules that fit a url the longest wins, of equally long
    ones that with the longer host; where a rule is given twice, the verdict
    that sorts last.  If none fits, ``rule`` is NULL and the verdict
    ``otherwise``.  NULL urls and urls without ``://`` have empty host and
    path.  Existing columns with the new names are replaced.
    """
    split = rules.where("rule IS NOT NULL").groupBy("rule").agg(F.max("verdict").alias("verdict")).select(
        F.substring_index("rule", "/", 1).alias("rule_host"),
        F.regexp_extract("rule", r"(?s)^[^/]*(.*)$", 1).alias("rule_path"),
        F.struct("rule", "verdict").alias("top"),
    )
    kept = pages.drop("host", "path", "rule", "verdict")
    located = kept.withColumns({"host": host_of(url_col), "path": path_of(url_col)})
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    urls = located.select("host", "path").distinct()
    keys = urls.select("host", "path", F.explode(suffixes).alias("rule_host")).join(
        split.select("rule_host").distinct(), "rule_host"
    )
    # A host of very many urls is swept in several parts, each with all rules of the host.
    most = 4 * shuffle_partitions(pages)
    hosts = keys.groupBy("rule_host").agg(F.least(F.ceil(F.count("*") / _KEYS), F.lit(most)).alias("parts"))
    spots = keys.join(hosts, "rule_host").select(
        "rule_host",
        F.pmod(F.xxhash64("host", "path"), "parts").alias("part"),
        _key(F.col("rule_host"), F.col("path")).alias("key"),
        F.lit(None).cast("struct<rule:string,verdict:string>").alias("top"),
        "host",
        "path",
    )
    edges = _boundaries(split).join(hosts, "rule_host").select(
        "rule_host", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "key", "top",
        F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("path"),
    )
    sweep = Window.partitionBy("rule_host", "part").orderBy("key", F.col("host").isNotNull())
    found = (
        spots.union(edges)
        .withColumn("top", F.last("top", ignorenulls=True).over(sweep.rowsBetween(Window.unboundedPreceding, 0)))
        .where("host IS NOT NULL AND top.rule IS NOT NULL")
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("top.rule"), F.length("rule_host"), "top")).alias("best"))
        .select("host", "path", F.col("best.top.rule").alias("rule"), F.col("best.top.verdict").alias("verdict"))
    )
    return located.join(found, ["host", "path"], "left").select(
        *kept.columns, "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict")
    )
