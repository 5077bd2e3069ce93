"""Duration text as found in ``scheduled_duration`` and ``actual_duration``.

A duration is ``H:MM:SS``: one or more digits of hours, then two-digit
minutes and seconds below 60.  Anything else (empty text, ``n/a``,
``1 day 01:10:07`` ...) is treated as missing.  Hours may reach 24 or more
(``25:10:07`` is a valid long flight).  All expressions are built-in
column functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DURATION_PATTERN = r"^([0-9]+):([0-5][0-9]):([0-5][0-9])$"


def _col(c: "Column | str") -> Column:
    return F.col(c) if isinstance(c, str) else c


def _part(c: Column, idx: int) -> Column:
    return F.regexp_extract(c, DURATION_PATTERN, idx).try_cast("long")


def duration_seconds(c: "Column | str") -> Column:
    """Whole seconds of a duration text, null when it does not parse."""
    c = _col(c)
    return F.when(
        c.rlike(DURATION_PATTERN),
        _part(c, 1) * 3600 + _part(c, 2) * 60 + _part(c, 3),
    )


def duration_minutes(c: "Column | str") -> Column:
    """Whole minutes of a duration text (seconds dropped), null when it does not parse."""
    c = _col(c)
    return F.when(c.rlike(DURATION_PATTERN), _part(c, 1) * 60 + _part(c, 2))


def parses(c: "Column | str") -> Column:
    """True when the text is a valid duration (false for null)."""
    return F.coalesce(_col(c).rlike(DURATION_PATTERN), F.lit(False))


def format_hours_minutes(total_minutes: "Column | str") -> Column:
    """Render minutes as ``H:M:00`` without zero padding (7386 -> ``123:6:00``)."""
    m = _col(total_minutes)
    return F.concat(
        F.floor(m / 60).cast("long").cast("string"),
        F.lit(":"),
        F.pmod(m, F.lit(60)).cast("string"),
        F.lit(":00"),
    )


def format_interval(interval: Column) -> Column:
    """Render a day-time interval as ``HH:MM:SS``, with days as hours (1 day 1:10:07 -> ``25:10:07``); null if negative."""
    seconds = F.floor(F.unix_micros(F.timestamp_micros(F.lit(0)) + interval) / 1_000_000)
    two = lambda part: F.lpad(part.cast("string"), 2, "0")
    hours = F.floor(seconds / 3600).cast("string")
    text = F.concat_ws(":", F.when(seconds < 36_000, F.lpad(hours, 2, "0")).otherwise(hours), two(F.floor(seconds / 60) % 60), two(seconds % 60))
    return F.when(seconds >= 0, text)
