"""Column expressions that parse container log lines and their paths.

Every function returns a ``pyspark.sql.Column`` built only from Spark's
built-in expressions, so parsing stays inside whole-stage code generation and
never leaves the JVM.  A failed parse gives the empty string for text parts
and NULL for times, as the analyses expect.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.functions import patterns

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log_level(value: ColumnOrName = "value", pattern: str = patterns.LEVEL) -> Column:
    """Leftmost level word in the line, or '' when the line has none."""
    return F.regexp_extract(_col(value), pattern, 1)


def timestamp_text(value: ColumnOrName = "value") -> Column:
    """The 17-character ``yy/MM/dd HH:mm:ss`` prefix of a timed line, else ''."""
    return F.regexp_extract(_col(value), patterns.TIMESTAMP_HEAD, 1)


def parse_log_time(ts_text: ColumnOrName, strict: bool = False) -> Column:
    """Read ``yy/MM/dd HH:mm:ss`` text as a wall-clock ``timestamp_ntz``.

    The year is 2000 + yy.  Impossible calendar values (month 13, day 45,
    hour 24) and second 60 give NULL; with ``strict`` they raise instead.
    Building the value from its six fields avoids any session time zone, so
    daylight-saving gaps cannot shift a time.
    """
    text = _col(ts_text)

    def field(pos: int) -> Column:
        return F.substring(text, pos, 2).try_cast("int")

    second = field(16)
    # The second-60 guard sits on the seconds argument only, so every use of
    # the timestamp text is always evaluated and whole-stage code generation
    # shares one regex result among the six fields.
    parsed = F.try_make_timestamp_ntz(
        field(1) + F.lit(2000), field(4), field(7), field(10), field(13), F.when(second < 60, second)
    )
    if strict:
        parsed = F.when(
            (text != F.lit("")) & parsed.isNull(),
            F.raise_error(F.concat(F.lit("invalid log timestamp: "), text)),
        ).otherwise(parsed)
    return parsed


def log_time(value: ColumnOrName = "value", strict: bool = False) -> Column:
    """Wall-clock time at the start of a line, NULL for untimed lines."""
    return parse_log_time(timestamp_text(value), strict=strict)


def component(value: ColumnOrName = "value") -> Column:
    """Logging component after the first level word, such as ``executor.Executor``."""
    return F.regexp_extract(_col(value), patterns.COMPONENT, 2)


def application_id(path: ColumnOrName = "file_path") -> Column:
    """First ``application_<cluster>_<number>`` in the path, '' if none."""
    return F.regexp_extract(_col(path), patterns.APPLICATION, 0)


def cluster_id(path: ColumnOrName = "file_path") -> Column:
    """Cluster id (first digit group of the application id), '' if none."""
    return F.regexp_extract(_col(path), patterns.APPLICATION, 1)


def app_number(path: ColumnOrName = "file_path") -> Column:
    """Application number within its cluster, zeros kept, '' if none."""
    return F.regexp_extract(_col(path), patterns.APPLICATION, 2)


def application_columns(path: ColumnOrName = "file_path") -> dict[str, Column]:
    """``application_id``, ``cluster_id`` and ``app_number`` for ``withColumns``."""
    return {
        "application_id": application_id(path),
        "cluster_id": cluster_id(path),
        "app_number": app_number(path),
    }


def container_id(path: ColumnOrName = "file_path") -> Column:
    """Whole container name from the path, without ``.log``; '' if none."""
    return F.regexp_extract(_col(path), patterns.CONTAINER, 0)


def container_part(path: ColumnOrName, group: int) -> Column:
    """One digit group of the container name: 1 cluster, 2 app, 3 attempt, 4 container."""
    return F.regexp_extract(_col(path), patterns.CONTAINER, group)


def strip_carriage_return(value: ColumnOrName = "value") -> Column:
    """The line without one trailing carriage return."""
    v = _col(value)
    return F.when(v.endswith(F.lit("\r")), v.substr(F.lit(1), F.length(v) - 1)).otherwise(v)


def message_template(value: ColumnOrName = "value") -> Column:
    """Message template: no trailing CR, no outer spaces or tabs, digit runs as '#'."""
    trimmed = F.btrim(strip_carriage_return(value), F.lit(" \t"))
    return F.regexp_replace(trimmed, "[0-9]+", "#")

