"""loglens: Spark-native analytics for container logs and trip records.

The library turns raw container log lines into tables (levels, timelines,
task and resource events, multi-line entries) and computes daily summaries
and quality checks over monthly trip files.  Every analysis is a DataFrame
transformation built from Spark's own expressions, so Catalyst plans it and
it runs unchanged from a laptop to a large cluster.
"""

__version__ = "0.1.0"
