"""Log-level analyses: counts, totals, shares, tokens, components, samples, search.

Every function takes a DataFrame of log lines (``value`` and, where needed,
``file_path`` and ``line_no``) and returns a lazy DataFrame.  Counting is a
plain ``groupBy`` whose partial aggregation runs before the shuffle, so only
a handful of rows per task cross the network however large the input is.
Small final results (at most one row per level or the top 20 components) are
ranked with a global window, which is safe because their size is bounded by
the number of distinct levels or by the limit, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions import logs, patterns
from loglens.operators import oracle_sql as q


def with_level(lines: DataFrame, pattern: str = patterns.LEVEL) -> DataFrame:
    """Add ``log_level``: the leftmost level word, '' when the line has none."""
    return lines.withColumn("log_level", logs.log_level("value", pattern))


def level_counts(lines: DataFrame, keep_unlevelled: bool = False) -> DataFrame:
    """``log_level, count``: lines per level, largest first, ties by level.

    Lines without a level are left out unless ``keep_unlevelled``; then they
    form the '' group.
    """
    counts = (
        lines.select(logs.log_level("value").alias("log_level"))
        .groupBy("log_level")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    if not keep_unlevelled:
        counts = counts.where(F.col("log_level") != "")
    return counts


def _rank_by(order: list[Column]) -> Column:
    # A global window over a result bounded by the number of levels.
    return F.row_number().over(Window.orderBy(*order)).cast("int")


def level_counts_all(lines: DataFrame) -> DataFrame:
    """``log_level, count, rank`` over all lines; '' is the no-level group."""
    counts = level_counts(lines, keep_unlevelled=True)
    return counts.withColumn(
        "rank", _rank_by([F.col("count").desc(), F.col("log_level").asc()])
    ).select("log_level", "count", "rank")


def totals_from_counts(counts_all: DataFrame) -> DataFrame:
    """One row of totals from ``level_counts(..., keep_unlevelled=True)``."""
    levelled = F.col("log_level") != ""
    return counts_all.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total_lines"),
        F.coalesce(F.sum(F.when(levelled, F.col("count"))), F.lit(0)).cast("bigint").alias("levelled_lines"),
        F.count_if(levelled).cast("bigint").alias("distinct_levels"),
    )


def level_totals(lines: DataFrame) -> DataFrame:
    """One row: ``total_lines, levelled_lines, distinct_levels`` (also when empty).

    Derived from the per-level counts, so the log is scanned once.
    """
    return totals_from_counts(level_counts(lines, keep_unlevelled=True))


def percentages_from_counts(counts: DataFrame) -> DataFrame:
    """``log_level, count, percent`` from per-level counts (levelled lines only)."""
    counts = counts.where(F.col("log_level") != "")
    # One row per level: the unpartitioned window holds at most four rows.
    total = F.sum("count").over(Window.partitionBy())
    return counts.select(
        "log_level",
        "count",
        (F.col("count").cast("double") * F.lit(100.0) / total).alias("percent"),
    )


def level_percentages(lines: DataFrame) -> DataFrame:
    """``log_level, count, percent``: each level's share of the levelled lines."""
    return percentages_from_counts(level_counts(lines))


def level_token_counts(lines: DataFrame, words: tuple[str, ...] = patterns.LEVEL_WORDS) -> DataFrame:
    """``level_token, occurrences, lines``: every level word occurrence counts.

    No level word contains another, and none can begin inside another's
    occurrence, so the left-to-right non-overlapping matches of the four
    words are each word's own occurrences: the drop in length when the word
    is removed.  That is plain string work and one global aggregate (no
    regex arrays, no explode, no shuffle beyond one row per task).
    """
    v = F.col("value")

    def occurrences(word: str):
        removed = F.replace(v, F.lit(word), F.lit(""))
        return ((F.length(v) - F.length(removed)) / F.lit(len(word))).cast("bigint")

    per_line = lines.select(*[occurrences(w).alias(f"n{i}") for i, w in enumerate(words)])
    totals = per_line.agg(
        *[F.coalesce(F.sum(f"n{i}"), F.lit(0)).cast("bigint").alias(f"o{i}") for i in range(len(words))],
        *[F.count_if(F.col(f"n{i}") > 0).cast("bigint").alias(f"l{i}") for i in range(len(words))],
    )
    rows = F.array(
        *[
            F.struct(F.lit(w).alias("level_token"), F.col(f"o{i}").alias("occurrences"), F.col(f"l{i}").alias("lines"))
            for i, w in enumerate(words)
        ]
    )
    return totals.select(F.explode(rows).alias("t")).select("t.*").where(F.col("lines") > 0)


def component_counts(lines: DataFrame, k: int = 20) -> DataFrame:
    """``rank, component, lines``: the ``k`` components with the most lines.

    The empty component (lines without ``LEVEL  name:``) is a group too.
    ``orderBy().limit()`` plans as a per-task top-k, never a global sort.
    """
    top = (
        lines.select(logs.component("value").alias("component"))
        .groupBy("component")
        .agg(F.count(F.lit(1)).alias("lines"))
        .orderBy(F.col("lines").desc(), F.col("component").asc())
        .limit(k)
    )
    return top.select(
        _rank_by([F.col("lines").desc(), F.col("component").asc()]).alias("rank"),
        "component",
        "lines",
    )


def search_lines(lines: DataFrame, pattern: str = "ERROR", regex: bool = False) -> DataFrame:
    """Rows whose ``value`` contains ``pattern`` (literal, case-sensitive) or matches it as a regex."""
    cond = F.col("value").rlike(pattern) if regex else F.col("value").contains(pattern)
    return lines.where(cond)


def first_lines_matching(lines: DataFrame, text: str, n: int = 20) -> DataFrame:
    """``pos, file_path, line_no, value``: the first ``n`` lines containing ``text``
    in file path and line order.  Planned as a top-k, not a full sort."""
    top = (
        lines.where(F.col("value").contains(text))
        .select("file_path", "line_no", "value")
        .orderBy("file_path", "line_no", "value")
        .limit(n)
    )
    pos = F.row_number().over(Window.orderBy("file_path", "line_no", "value")).cast("int")
    return top.select(pos.alias("pos"), "file_path", "line_no", "value")


def _row_hash(seed: int, cols: list[str]) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def sample_entries(lines: DataFrame, n: int = 10, seed: int = 42) -> DataFrame:
    """``log_entry, log_level``: ``min(n, candidates)`` random levelled lines.

    Candidates are ranked by a seeded hash of the row's identity; each task
    keeps its own top ``n`` and only those are merged, so the choice is
    repeatable, varies with the seed and does not favour the start of the table.
    """
    key_cols = [c for c in ("file_path", "line_no", "value") if c in lines.columns]
    candidates = with_level(lines).where(F.col("log_level") != "")
    return (
        candidates.withColumn("_h", _row_hash(seed, key_cols))
        .orderBy("_h", *key_cols)
        .limit(n)
        .select(F.col("value").alias("log_entry"), "log_level")
    )


def sample_fraction(lines: DataFrame, fraction: float = 0.001, seed: int = 42) -> DataFrame:
    """Keep each row with probability ``fraction``, repeated rows independently of each other.

    The same seed picks the same rows however the table is stored: equal rows
    are counted, their copies numbered, and a copy is kept by a hash of seed, row
    and number.
    """
    copies = lines.groupBy(*lines.columns).agg(F.count("*").alias("_copies"))
    numbered = copies.select(*lines.columns, F.explode(F.sequence(F.lit(1).cast("long"), "_copies")).alias("_copy"))
    drawn = F.pmod(F.xxhash64(F.lit(seed), *lines.columns, "_copy"), F.lit(1 << 53))
    return numbered.where(drawn < int(fraction * (1 << 53))).drop("_copy")


LEVEL_COUNTS_ALL_SQL = f"""
SELECT log_level, count, CAST(row_number() OVER (ORDER BY count DESC, log_level) AS INTEGER) AS rank
FROM (SELECT {q.LEVEL} AS log_level, count(*) AS count FROM container_log_lines GROUP BY 1)
"""

LEVEL_COUNTS_SQL = f"""
SELECT {q.LEVEL} AS log_level, count(*) AS count FROM container_log_lines
WHERE {q.LEVEL} <> '' GROUP BY 1
"""

LEVEL_TOTALS_SQL = f"""
SELECT count(*) AS total_lines, count(*) FILTER (WHERE {q.LEVEL} <> '') AS levelled_lines,
       count(DISTINCT {q.LEVEL}) FILTER (WHERE {q.LEVEL} <> '') AS distinct_levels
FROM container_log_lines
"""

LEVEL_PERCENTAGES_SQL = f"""
SELECT log_level, count, count * 100.0 / sum(count) OVER () AS percent
FROM ({LEVEL_COUNTS_SQL})
"""

LEVEL_TOKEN_COUNTS_SQL = """
WITH t AS (SELECT unnest(regexp_extract_all(value, '(INFO|WARN|ERROR|DEBUG)', 1)) AS level_token,
                  row_number() OVER () AS rid
           FROM (SELECT value FROM container_log_lines))
SELECT level_token, count(*) AS occurrences, count(DISTINCT rid) AS lines FROM t GROUP BY 1
"""

COMPONENT_COUNTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY lines DESC, component) AS INTEGER) AS rank, component, lines
FROM (SELECT regexp_extract(value, '(INFO|WARN|ERROR|DEBUG)\\s+([^:]+):', 2) AS component, count(*) AS lines
      FROM container_log_lines GROUP BY 1)
ORDER BY lines DESC, component LIMIT 20
"""

ERROR_LINE_SEARCH_SQL = """
SELECT file_path, line_no, value FROM container_log_lines WHERE contains(value, 'ERROR')
"""

PYTHON_TIMING_LINES_FIRST20_SQL = """
SELECT CAST(row_number() OVER (ORDER BY file_path, line_no, value) AS INTEGER) AS pos, file_path, line_no, value
FROM container_log_lines WHERE contains(value, 'PythonRunner: Times:')
ORDER BY file_path, line_no, value LIMIT 20
"""
