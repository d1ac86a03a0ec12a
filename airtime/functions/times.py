"""Parsing of wall-clock text into timestamps and dates.

Raw exports carry times as text such as ``2025-01-15 20:00:00``, sometimes
with ``T`` instead of the space or with a fractional second. Parsing is strict:
anything that is not such a time (blank text, ``N/A``, an impossible date)
becomes NULL instead of failing the job, and the fraction is truncated so all
downstream arithmetic works in whole seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd HH:mm:ss, 'T' allowed for the space, optional fractional second.
WALLCLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$"
# yyyy-MM-dd.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
# Open-ended validity is written as this day.
OPEN_END_DATE = "9999-12-31"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters treated as surrounding white space.
WHITESPACE = " \t\n\r\x0b\x0c"


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing white space (tabs and newlines included)."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def parse_wallclock(c: Column | str) -> Column:
    """Text to ``timestamp_ntz`` truncated to the second; NULL when not a time."""
    t = strip_spaces(c)
    return F.when(t.rlike(WALLCLOCK_PATTERN), F.substring(t, 1, 19).try_cast("timestamp_ntz"))


def parse_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text to ``date``; NULL for any other text."""
    t = _col(c)
    return F.when(t.rlike(DATE_PATTERN), t.try_cast("date"))


def local_to_utc(ts: Column | str, zone: str) -> Column:
    """Read a zone-less wall-clock time as local time in ``zone`` and give UTC.

    A time in the repeated autumn hour means the earlier instant; a time in the
    skipped spring hour moves forward by the gap.
    """
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), _col(ts))


def _seconds(ts: Column) -> Column:
    """Whole seconds since the year 0, a fraction dropped."""
    since = ts.cast("timestamp_ntz") - F.lit("0000-01-01 00:00:00").cast("timestamp_ntz")
    return since.cast("interval second").cast("bigint")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when reversed).

    Zone-less times give wall-clock differences whatever the session time zone
    (no daylight-saving shifts). Fractions of a second are dropped from both
    times first. Each time is named once, because Spark repeats the parsing of a
    time wherever a filter names it.
    """
    return _seconds(_col(end)) - _seconds(_col(start))


def hour_start(ts: Column | str) -> Column:
    """The full hour containing ``ts``, kept zone-less."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
