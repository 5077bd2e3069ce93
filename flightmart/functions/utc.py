"""Calendar arithmetic in UTC that ignores the session time zone.

Spark derives dates and hours of a ``timestamp`` in the session time
zone.  The jobs must give the same answer on any cluster, so days, hours
and months are computed from epoch microseconds, and range filters use
literal instants.  Range filters on the raw column are pushed down to the
Parquet scan (and to partition pruning on a date-partitioned table).
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: "Column | str") -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(x: Column, d: int) -> Column:
    """Integer floor division of a long column by a positive constant."""
    # x - pmod(x, d) is an exact multiple of d, so the quotient is exact.
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("long")


def parse_utc(text: Column) -> Column:
    """The instant a text of date and time names, in UTC unless it has a zone of its own; null for any other text."""
    # both casts name their zone, so the session's is never used; a time of day alone would count as today's
    time = F.when(text.rlike(r"^\s*\d{4}-\d{1,2}-\d{1,2}"), F.trim(text))
    return F.coalesce(F.concat(time, F.lit("Z")).try_cast("timestamp"), F.concat(time, F.lit(" 00:00:00Z")).try_cast("timestamp"), F.when(time.rlike(r":.*[A-Za-z+-]"), time.try_cast("timestamp")))


def utc_date(ts: "Column | str") -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(_floor_div(F.unix_micros(_col(ts)), MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: "Column | str") -> Column:
    """The instant truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_month_start(ts: "Column | str") -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def instant(day: dt.date, hour: int = 0) -> dt.datetime:
    """Midnight (or the given hour) of a UTC day as an aware datetime literal."""
    return dt.datetime(day.year, day.month, day.day, hour, tzinfo=dt.timezone.utc)


def day_range(ts: "Column | str", day: dt.date) -> Column:
    """``ts`` within one UTC day, half open."""
    c = _col(ts)
    start = instant(day)
    return (c >= F.lit(start)) & (c < F.lit(start + dt.timedelta(days=1)))


def month_bounds(year: int, month: int) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime(year, month, 1, tzinfo=dt.timezone.utc)
    end = dt.datetime(year + (month == 12), month % 12 + 1, 1, tzinfo=dt.timezone.utc)
    return start, end


def month_range(ts: "Column | str", year: int, month: int) -> Column:
    """``ts`` within one UTC calendar month, half open."""
    c = _col(ts)
    start, end = month_bounds(year, month)
    return (c >= F.lit(start)) & (c < F.lit(end))


def partition_days(df_columns: list[str], first: dt.date, last: dt.date, column: str = "data_act_dep") -> Column:
    """``column`` between two dates when the relation is partitioned by departure date, else true.

    The date partition holds the UTC date of ``actual_departure``, so this
    filter repeats a departure-time range in a form that prunes partitions.
    """
    if column not in df_columns:
        return F.lit(True)
    return F.col(column).between(F.lit(first), F.lit(last))


def days_in_month(year: int, month: int) -> int:
    return calendar.monthrange(year, month)[1]


def month_length(month_start: "Column | str") -> Column:
    """Number of days of the month that starts at the given date."""
    m = _col(month_start)
    return F.datediff(F.add_months(m, 1), m)


def whole_seconds_between(later: "Column | str", earlier: "Column | str") -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded toward negative infinity."""
    return _floor_div(F.unix_micros(_col(later)) - F.unix_micros(_col(earlier)), 1_000_000)


def whole_minutes_between(later: "Column | str", earlier: "Column | str") -> Column:
    """Whole minutes from ``earlier`` to ``later``, rounded toward negative infinity."""
    return _floor_div(F.unix_micros(_col(later)) - F.unix_micros(_col(earlier)), 60_000_000)
