"""Time expressions shared by the trip and log analyses.

Trip and log times are wall-clock values without a zone (``timestamp_ntz``).
Year filters are written as half-open ranges of ``timestamp_ntz`` literals so
that Parquet readers can skip row groups by their min/max statistics, which a
``year(ts) = Y`` predicate would prevent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def ntz_literal(text: str) -> Column:
    """A ``timestamp_ntz`` literal from ``YYYY-MM-DD HH:MM:SS`` text."""
    return F.expr(f"TIMESTAMP_NTZ '{text}'")


def year_start(year: int) -> Column:
    return ntz_literal(f"{year:04d}-01-01 00:00:00")


def in_year(ts: Column | str, year: int) -> Column:
    """True when the wall-clock time lies in the calendar year; NULL drops out."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (c >= year_start(year)) & (c < year_start(year + 1))


def _parts(start: Column | str, end: Column | str) -> Column:
    """The interval between two wall-clock times.

    ``timestamp_diff`` would read them in the session time zone and count an
    hour more or less where clocks change.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return e - s


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end`` (wall-clock values, no zone)."""
    gap = _parts(start, end)
    minutes = (F.extract(F.lit("DAY"), gap).cast("long") * 24 + F.extract(F.lit("HOUR"), gap)) * 60 + F.extract(F.lit("MINUTE"), gap)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), gap) * 1_000_000).cast("long")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Minutes from ``start`` to ``end`` as a double, microsecond precision."""
    return micros_between(start, end).cast("double") / F.lit(60_000_000.0)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (wall-clock values, no zone)."""
    return (micros_between(start, end) / 1_000_000).cast("long")


def hour_start(ts: Column | str) -> Column:
    """The wall-clock time truncated to the hour, still ``timestamp_ntz``.

    ``date_trunc`` would return a zoned timestamp interpreted in the session
    time zone, which shifts wall-clock hours inside daylight-saving gaps.  The
    minutes and seconds are taken off as an interval instead.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return c - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(c), F.extract(F.lit("SECOND"), c))


def wall_clock_instant(ts: Column | str) -> Column:
    """The wall-clock time as a zoned instant, read as if it were UTC.

    Streaming watermarks need ``TIMESTAMP``; going through epoch microseconds
    keeps the mapping independent of the session time zone.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(micros_between(F.expr(_EPOCH_NTZ), c))


def instant_utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant (inverse of ``wall_clock_instant`` for dates)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))
