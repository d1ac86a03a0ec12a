"""Exact two-decimal arithmetic for minutes and completion rates.

Minutes and rates are reported to two decimals, rounded half away from zero
on the exact decimal value. Doing that on doubles drifts (``round(1.005, 2)``
differs between engines), so every value is carried as a whole number of
hundredths and divided by 100 only at the output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtime.functions.times import strip_spaces

_LONG = "bigint"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minutes_hundredths(seconds: Column | str) -> Column:
    """round(seconds / 60, 2) as hundredths of a minute. Thirds of a hundredth are never halves."""
    return F.rint(_col(seconds).cast(_LONG) * 5 / 3).cast(_LONG)


def rate_hundredths_from_minutes(minutes_h: Column | str, duration: Column | str,
                                 cap: int = 100) -> Column:
    """min(cap, round(minutes / duration * 100, 2)) in hundredths of a percent.

    ``minutes_h`` is already rounded minutes in hundredths. NULL when either
    input is NULL or the duration is not positive. There is no lower cap.
    """
    m = _col(minutes_h).cast(_LONG)
    d = _col(duration).cast(_LONG)
    rate = F.least(F.round(F.try_divide(m * 100, d)).cast(_LONG), F.lit(cap * 100).cast(_LONG))
    return F.when(m.isNotNull() & d.isNotNull() & (d > 0), rate)


def rate_hundredths_from_seconds(seconds: Column | str, duration: Column | str,
                                 cap: int = 100) -> Column:
    """min(cap, round(seconds / 60 / duration * 100, 2)) from unrounded minutes."""
    s = _col(seconds).cast(_LONG)
    d = _col(duration).cast(_LONG)
    rate = F.least(F.round(F.try_divide(s * 500, d * 3)).cast(_LONG), F.lit(cap * 100).cast(_LONG))
    return F.when(s.isNotNull() & d.isNotNull() & (d > 0), rate)


def from_hundredths(h: Column | str) -> Column:
    """Hundredths to a double with two decimals."""
    return (_col(h).cast("double") / F.lit(100.0))


def hundredths_of(x: Column | str) -> Column:
    """A double already holding two decimals back to exact hundredths."""
    return F.round(_col(x) * 100).cast(_LONG)


def parse_whole_number(c: Column | str) -> Column:
    """Integer value of optionally signed whole-number text; spaces ignored.

    Fractional, empty, NULL or out-of-range text gives NULL.
    """
    t = strip_spaces(c)
    return F.when(t.rlike(r"^[+-]?\d+$"), t.try_cast("int"))
