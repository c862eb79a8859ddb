"""Regular expressions that define how container log lines and paths are read.

All of them are Java regular expressions evaluated by Spark's built-in
``regexp_extract`` / ``rlike``; they are written so that RE2 (DuckDB) reads
them the same way, which lets the SQL oracles reuse them verbatim.
"""

# The four log levels, matched case-sensitively anywhere in a line; the
# leftmost occurrence wins, so "WARNING" reads as WARN and "FATAL" as nothing.
LEVEL = r"(INFO|WARN|ERROR|DEBUG)"

# The level words, in the order used for documentation and tests.
LEVEL_WORDS = ("INFO", "WARN", "ERROR", "DEBUG")

# A timed line starts with "yy/MM/dd HH:mm:ss" (17 characters).
TIMESTAMP_HEAD = r"^(\d{2}/\d{2}/\d{2} \d{2}:\d{2}:\d{2})"

# Length of the timestamp text at the start of a timed line.
TIMESTAMP_WIDTH = 17

# Application directory in a log path: cluster id (epoch millis of the
# resource manager start) and application sequence number.
APPLICATION = r"application_(\d+)_(\d+)"

# Container file name: cluster id, application number, attempt, container.
CONTAINER = r"container_(\d+)_(\d+)_(\d+)_(\d+)"

# Logging component: the text between a level word followed by white space
# and the next colon.
COMPONENT = r"(INFO|WARN|ERROR|DEBUG)\s+([^:]+):"

# Container number of the application master.
MASTER_CONTAINER = "000001"
