"""Parsing and exact two-decimal arithmetic."""

import datetime as dt
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airtime.functions.numbers import (from_hundredths, minutes_hundredths, parse_whole_number,
                                       rate_hundredths_from_minutes, rate_hundredths_from_seconds)
from airtime.functions.times import local_to_utc, parse_date, parse_wallclock, seconds_between
from airtime.operators.staging import typed_viewing_events


def test_wallclock_parsing(spark):
    cases = [
        ("2025-01-15 20:00:00", dt.datetime(2025, 1, 15, 20)),
        ("2025-01-15T20:00:00", dt.datetime(2025, 1, 15, 20)),
        ("2025-01-15 20:00:00.987", dt.datetime(2025, 1, 15, 20)),
        ("  2025-01-15 20:00:05 ", dt.datetime(2025, 1, 15, 20, 0, 5)),
        ("\t2025-01-15 20:00:05\n", dt.datetime(2025, 1, 15, 20, 0, 5)),
        ("2025-02-30 10:00:00", None),
        ("2025-01-15 24:00:00", None),
        ("2025-01-15", None),
        ("2025-01-15 20:00", None),
        ("2025-01-15 20:00:00+02:00", None),
        ("N/A", None),
        (" ", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(parse_wallclock("s")).collect()]
    assert got == [e for _, e in cases]


def test_date_and_number_parsing(spark):
    df = spark.createDataFrame([("2025-01-01", "45"), ("9999-12-31", " 45 "), ("2025-13-01", "-3"),
                                ("01/02/2025", "+7"), (None, "45.5"), ("", ""), ("2025-1-1", None),
                                ("2024-02-29", "99999999999")], "d string, n string")
    got = df.select(parse_date("d"), parse_whole_number("n")).collect()
    assert [r[0] for r in got] == [dt.date(2025, 1, 1), dt.date(9999, 12, 31), None, None, None, None, None,
                                   dt.date(2024, 2, 29)]
    assert [r[1] for r in got] == [45, 45, -3, 7, None, None, None, None]


def _round_half_away(x: Fraction) -> int:
    n = abs(x)
    whole = int(n)
    if n - whole >= Fraction(1, 2):
        whole += 1
    return whole if x >= 0 else -whole


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.integers(-200000, 200000), st.integers(-5, 400)), min_size=200, max_size=200))
def test_minutes_and_rates_are_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "s long, d int")
    m = minutes_hundredths("s")
    got = df.select("s", "d", m.alias("m"), rate_hundredths_from_minutes(m, "d").alias("r"),
                    rate_hundredths_from_seconds("s", "d").alias("x"), from_hundredths(m).alias("mm")).collect()
    for row in got:
        s, d = row["s"], row["d"]
        mh = _round_half_away(Fraction(s, 60) * 100)
        assert row["m"] == mh
        assert row["mm"] == mh / 100
        if d <= 0:
            assert row["r"] is None and row["x"] is None
        else:
            assert row["r"] == min(10000, _round_half_away(Fraction(mh, 100) / d * 100 * 100))
            assert row["x"] == min(10000, _round_half_away(Fraction(s, 60) / d * 100 * 100))


def test_local_times_convert_to_utc_across_daylight_saving(spark):
    df = spark.createDataFrame([("2025-01-15 10:00:00",), ("2025-03-30 03:30:00",), ("2025-10-26 03:30:00",),
                                ("2025-07-01 12:00:00",)], "s string")
    got = [r[0] for r in df.select(local_to_utc(parse_wallclock("s"), "Europe/Vilnius")).collect()]
    assert got == [dt.datetime(2025, 1, 15, 8), dt.datetime(2025, 3, 30, 1, 30),
                   dt.datetime(2025, 10, 26, 0, 30), dt.datetime(2025, 7, 1, 9)]


def test_filter_on_session_length_parses_each_time_once(spark):
    records = typed_viewing_events(spark.range(1).select(F.col("id").cast("string").alias("start_time"), F.col("id").cast("string").alias("end_time")))
    minutes = minutes_hundredths(seconds_between("start_time_ts", "end_time_ts"))
    plan = records.filter(minutes > 500)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.split("Filter ", 1)[1].count("RLIKE") == 2
