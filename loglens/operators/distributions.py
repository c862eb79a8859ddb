"""Distributions of application durations on a log scale: histograms and
Gaussian kernel densities, per cluster.

The input is one row per application, so its size is the number of
applications, not lines.  Global bounds (count, min, max) are a single-row
aggregate joined back with a broadcast equi-join on a constant key; per
cluster statistics are one row per cluster.  The density is evaluated on a
fixed 200-point grid, so each application contributes exactly 200 rows
however many applications a cluster has.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.operators import oracle_sql as q

GRID_POINTS = 200


def log_points(durations: DataFrame) -> DataFrame:
    """``cluster_id, x``: log10 of positive durations; NULL and non-positive drop out."""
    return durations.where(F.col("duration_sec") > 0).select(
        "cluster_id", F.log10("duration_sec").alias("x")
    )


def sturges_bins(n: Column) -> Column:
    """``ceil(log2(n)) + 1`` computed exactly for integer ``n >= 1``."""
    c0 = F.ceil(F.log2(n))
    c = (
        F.when(F.pow(F.lit(2.0), c0 - 1) >= n, c0 - 1)
        .when(F.pow(F.lit(2.0), c0) < n, c0 + 1)
        .otherwise(c0)
    )
    return (c + 1).cast("int")


def _attach(points: DataFrame, one_row: DataFrame) -> DataFrame:
    k = "_one"
    return points.withColumn(k, F.lit(1)).join(F.broadcast(one_row.withColumn(k, F.lit(1))), k).drop(k)


def _bin_layout(points: DataFrame) -> DataFrame:
    """One row: ``n, lo, bins, width`` over all points."""
    stats = points.agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"))
    bins = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(sturges_bins(F.col("n")))
    return stats.where(F.col("n") > 0).select(
        "n", "lo", bins.alias("bins"), ((F.col("hi") - F.col("lo")) / bins).alias("width")
    )


def histogram(points: DataFrame, group_cols: list[str]) -> DataFrame:
    """Equal-width bins shared by all rows of ``points``; counts per group and bin.

    Bin b covers ``[lo + (b-1) w, lo + b w)``; the last bin also includes its
    upper edge.  Edges are returned as seconds (10 to the edge).
    """
    layout = _bin_layout(points)
    raw = F.floor((F.col("x") - F.col("lo")) / F.col("width")).cast("int") + 1
    binned = _attach(points, layout).withColumn(
        "bin", F.when(F.col("width") == 0, F.lit(1)).otherwise(F.least(raw, F.col("bins")))
    )
    counted = binned.groupBy(*group_cols, "bin", "lo", "width", "n").agg(F.count(F.lit(1)).alias("count"))
    return counted.select(
        *group_cols,
        F.col("bin").cast("int").alias("bin"),
        F.pow(F.lit(10.0), F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("lower_sec"),
        F.pow(F.lit(10.0), F.col("lo") + F.col("bin") * F.col("width")).alias("upper_sec"),
        "count",
        F.col("n").alias("sample_size"),
    )


def duration_histogram(durations: DataFrame) -> DataFrame:
    """``cluster_id, bin, lower_sec, upper_sec, count`` on bins shared by all clusters."""
    return histogram(log_points(durations), ["cluster_id"]).drop("sample_size")


def busiest_cluster_durations(durations: DataFrame, summary: DataFrame) -> DataFrame:
    """The histogram of the rank-1 cluster only, with its bins and sample size."""
    busiest = summary.where(F.col("rank") == 1).select("cluster_id")
    # At most one row: a broadcast semi-join.
    mine = durations.join(F.broadcast(busiest), "cluster_id", "left_semi")
    return histogram(log_points(mine), ["cluster_id"])


def duration_kde(durations: DataFrame, grid_points: int = GRID_POINTS) -> DataFrame:
    """``cluster_id, grid_index, duration_sec, density`` on a grid shared by all clusters.

    Bandwidth per cluster is Scott's rule on log10 durations, ``sd * m^(-1/5)``;
    clusters with fewer than two durations or zero variance get no curve.
    """
    points = log_points(durations)
    per_cluster = (
        points.groupBy("cluster_id")
        .agg(
            F.count(F.lit(1)).alias("m"),
            F.stddev_samp("x").alias("sd"),
            F.min("x").alias("xmin"),
            F.max("x").alias("xmax"),
        )
        .where((F.col("m") >= 2) & (F.col("sd") > 0))
        .withColumn("h", F.col("sd") * F.pow(F.col("m").cast("double"), F.lit(-0.2)))
    )
    grid = per_cluster.agg(
        F.min(F.col("xmin") - 3 * F.col("h")).alias("g0"),
        F.max(F.col("xmax") + 3 * F.col("h")).alias("g1"),
    )
    step = (F.col("g1") - F.col("g0")) / F.lit(grid_points - 1)
    evaluated = (
        _attach(points.join(per_cluster.select("cluster_id", "h"), "cluster_id"), grid)
        .select(
            "cluster_id",
            "h",
            "x",
            "g0",
            "g1",
            F.explode(F.sequence(F.lit(0), F.lit(grid_points - 1))).alias("grid_index"),
        )
        .withColumn("g", F.col("g0") + F.col("grid_index") * step)
        .withColumn("z", (F.col("g") - F.col("x")) / F.col("h"))
        .withColumn("k", F.exp(-0.5 * F.col("z") * F.col("z")) / F.lit(math.sqrt(2 * math.pi)))
    )
    return evaluated.groupBy("cluster_id", "grid_index", "g", "h").agg(F.avg("k").alias("mean_k")).select(
        "cluster_id",
        F.col("grid_index").cast("int").alias("grid_index"),
        F.pow(F.lit(10.0), F.col("g")).alias("duration_sec"),
        (F.col("mean_k") / F.col("h")).alias("density"),
    )


_POINTS = f"""
SELECT cluster_id, log10(date_diff('second', start_time, end_time)) AS x
FROM ({q.TIMELINE}) WHERE date_diff('second', start_time, end_time) > 0
"""

_LAYOUT = f"""
SELECT n, lo, bins, (hi - lo) / bins AS width FROM (
  SELECT count(*) AS n, min(x) AS lo, max(x) AS hi,
         CASE WHEN max(x) = min(x) THEN 1
              ELSE CAST(ceil(log2(count(*)) - 1e-9) AS INTEGER) + 1 END AS bins
  FROM p) WHERE n > 0
"""

DURATION_HISTOGRAM_SQL = f"""
WITH p AS ({_POINTS}), l AS ({_LAYOUT}),
b AS (SELECT cluster_id, CASE WHEN width = 0 THEN 1 ELSE least(CAST(floor((x - lo) / width) AS INTEGER) + 1, bins) END AS bin,
             lo, width FROM p, l)
SELECT cluster_id, CAST(bin AS INTEGER) AS bin, pow(10, lo + (bin - 1) * width) AS lower_sec,
       pow(10, lo + bin * width) AS upper_sec, count(*) AS count
FROM b GROUP BY cluster_id, bin, lo, width
"""

BUSIEST_CLUSTER_DURATIONS_SQL = f"""
WITH t AS ({q.TIMELINE}),
top AS (SELECT cluster_id FROM t GROUP BY cluster_id ORDER BY count(*) DESC, cluster_id LIMIT 1),
p AS (SELECT cluster_id, log10(date_diff('second', start_time, end_time)) AS x FROM t
      WHERE date_diff('second', start_time, end_time) > 0 AND cluster_id IN (SELECT cluster_id FROM top)),
l AS ({_LAYOUT}),
b AS (SELECT cluster_id, CASE WHEN width = 0 THEN 1 ELSE least(CAST(floor((x - lo) / width) AS INTEGER) + 1, bins) END AS bin,
             lo, width, n FROM p, l)
SELECT cluster_id, CAST(bin AS INTEGER) AS bin, pow(10, lo + (bin - 1) * width) AS lower_sec,
       pow(10, lo + bin * width) AS upper_sec, count(*) AS count, n AS sample_size
FROM b GROUP BY cluster_id, bin, lo, width, n
"""

DURATION_KDE_SQL = f"""
WITH p AS ({_POINTS}),
c AS (SELECT cluster_id, count(*) AS m, stddev_samp(x) AS sd, min(x) AS xmin, max(x) AS xmax,
             stddev_samp(x) * pow(count(*), -0.2) AS h
      FROM p GROUP BY cluster_id HAVING count(*) >= 2 AND stddev_samp(x) > 0),
g AS (SELECT min(xmin - 3 * h) AS g0, max(xmax + 3 * h) AS g1 FROM c),
grid AS (SELECT i AS grid_index, g0 + i * (g1 - g0) / 199 AS gv FROM g, range(200) r(i))
SELECT c.cluster_id, CAST(grid.grid_index AS INTEGER) AS grid_index, pow(10, grid.gv) AS duration_sec,
       avg(exp(-0.5 * pow((grid.gv - p.x) / c.h, 2)) / sqrt(2 * pi())) / c.h AS density
FROM c JOIN p USING (cluster_id), grid
GROUP BY c.cluster_id, grid.grid_index, grid.gv, c.h
"""
