"""Interval operators against brute force on random small schedules."""

import datetime as dt
import itertools

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airtime.operators import intervals
from airtime.operators.staging import typed_broadcast_schedule
from airtime.sources.tables import BROADCAST_SCHEDULE
from tests.oracle import TABLES, assert_same, sql_text

BASE = dt.datetime(2025, 1, 15, 18, 0)


def _fmt(minutes):
    return None if minutes is None else (BASE + dt.timedelta(minutes=minutes)).strftime("%Y-%m-%d %H:%M:%S")


slot = st.tuples(st.sampled_from(["c1", "c2"]), st.sampled_from(["p1", "p2"]),
                 st.one_of(st.none(), st.integers(0, 600).map(lambda m: m * 5)),
                 st.one_of(st.none(), st.integers(0, 600).map(lambda m: m * 5)))


def _schedule(spark, slots):
    rows = [(f"s{i:03d}", "swe", ch, prog, _fmt(a), _fmt(b)) for i, (ch, prog, a, b) in enumerate(slots)]
    # a republished copy of the first slot
    if rows:
        rows.append(("s999", *rows[0][1:]))
    return rows, typed_broadcast_schedule(spark.createDataFrame(rows, BROADCAST_SCHEDULE))


def _minutes(a, b):
    s = (b - a).total_seconds()
    h = (abs(int(s)) * 10 + 3) // 6
    return (h if s >= 0 else -h) / 100


@settings(max_examples=3, deadline=None)
@given(st.lists(slot, min_size=0, max_size=40))
def test_overlap_pairs_match_brute_force(spark, slots):
    rows, sched = _schedule(spark, slots)
    parsed = [(sid, ch, dt.datetime.fromisoformat(a) if a else None, dt.datetime.fromisoformat(b) if b else None)
              for sid, _, ch, _, a, b in rows]
    expected = set()
    for x, y in itertools.permutations(parsed, 2):
        if x[1] != y[1] or not (x[0] < y[0]) or None in (x[2], x[3], y[2], y[3]):
            continue
        if x[2] < y[3] and y[2] < x[3]:
            o1, o2 = max(x[2], y[2]), min(x[3], y[3])
            m = _minutes(o1, o2)
            expected.add((x[0], y[0], o1, o2, m, m > 10))
    got = {(r["schedule_id_1"], r["schedule_id_2"], r["overlap_start"], r["overlap_end"], r["overlap_minutes"],
            r["is_severe_overlap"]) for r in intervals.schedule_overlap_pairs(sched).collect()}
    assert got == expected


@settings(max_examples=3, deadline=None)
@given(st.lists(slot, min_size=0, max_size=40))
def test_conflict_groups_match_union_find(spark, slots):
    rows, sched = _schedule(spark, slots)
    proper = [(sid, ch, dt.datetime.fromisoformat(a), dt.datetime.fromisoformat(b))
              for sid, _, ch, _, a, b in rows if a and b and a < b]
    parent = {p[0]: p[0] for p in proper}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for x, y in itertools.combinations(proper, 2):
        if x[1] == y[1] and x[2] < y[3] and y[2] < x[3]:
            parent[find(x[0])] = find(y[0])
    groups = {}
    for p in proper:
        groups.setdefault(find(p[0]), []).append(p)
    expected = set()
    for members in groups.values():
        if len(members) >= 2:
            gid = min(m[0] for m in members)
            for m in members:
                expected.add((m[0], gid, len(members), min(x[2] for x in members), max(x[3] for x in members)))
    got = {(r["schedule_id"], r["group_id"], r["group_size"], r["group_start"], r["group_end"])
           for r in intervals.overlap_conflict_groups(sched).collect()}
    assert got == expected


@settings(max_examples=3, deadline=None)
@given(st.lists(slot, min_size=1, max_size=30), st.lists(st.integers(0, 620), min_size=1, max_size=30))
def test_on_air_ranges_are_disjoint_and_cover_every_slot(spark, slots, probes):
    rows, sched = _schedule(spark, slots)
    ranges = intervals.slot_coverage(sched).collect()
    for prog in ("p1", "p2"):
        mine = sorted((r["cover_start"], r["cover_end"]) for r in ranges if r["program_id"] == prog)
        for (a1, b1), (a2, b2) in zip(mine, mine[1:]):
            assert b1 <= a2
        for p in probes:
            t = BASE + dt.timedelta(minutes=p * 5)
            in_slot = any(r[3] == prog and r[4] and r[5] and r[4] < r[5]
                          and dt.datetime.fromisoformat(r[4]) <= t < dt.datetime.fromisoformat(r[5]) for r in rows)
            in_range = sum(1 for a, b in mine if a <= t < b)
            assert in_range == (1 if in_slot else 0)


def test_sessions_count_for_every_slot_they_start_in(spark):
    rows, sched = _schedule(spark, [("c1", "p1", 0, 60), ("c2", "p1", 30, 90), ("c1", "p1", 60, 120)])
    sessions = spark.createDataFrame([("swe", "p1", BASE + dt.timedelta(minutes=45)),
                                      ("swe", "p1", BASE + dt.timedelta(minutes=60))],
                                     "tenant string, content_id string, start_time_ts timestamp_ntz")
    got = sorted(r["schedule_id"] for r in intervals.sessions_in_slots(sessions, sched).collect())
    assert got == ["s000", "s001", "s001", "s002", "s999"]
    assert intervals.sessions_in_slots(sessions, sched).filter(F.col("schedule_id") == "s000").count() == 1


def test_slots_with_a_far_off_end_stay_exact(spark):
    forever = "9999-12-31 00:00:00"
    rows = [("s1", "swe", "c1", "p1", _fmt(0), forever), ("s2", "swe", "c1", "p2", _fmt(60), _fmt(120)),
            ("s3", "swe", "c1", "p2", _fmt(9000), _fmt(9060)), ("s4", "swe", "c2", "p2", _fmt(60), _fmt(120))]
    sched = typed_broadcast_schedule(spark.createDataFrame(rows, BROADCAST_SCHEDULE))
    pairs = {(r["schedule_id_1"], r["schedule_id_2"], r["overlap_minutes"]) for r in intervals.schedule_overlap_pairs(sched).collect()}
    assert pairs == {("s1", "s2", 60.0), ("s1", "s3", 60.0)}
    viewing = spark.createDataFrame([("swe", p, "linear", BASE + dt.timedelta(minutes=m)) for p, m in
                                     (("p1", -1), ("p1", 0), ("p1", 5_000_000), ("p2", 90), ("p2", 150))],
                                    "tenant string, content_id string, event_type string, start_time_ts timestamp_ntz")
    flags = {(r["content_id"], r["start_time_ts"]): r["has_schedule_match"]
             for r in intervals.flag_schedule_matches(viewing, sched).collect()}
    assert [flags[p, BASE + dt.timedelta(minutes=m)] for p, m in
            (("p1", -1), ("p1", 0), ("p1", 5_000_000), ("p2", 90), ("p2", 150))] == [False, True, True, True, False]
    assert sorted(r["schedule_id"] for r in intervals.sessions_in_slots(viewing, sched).collect()) == ["s1", "s1", "s2", "s4"]
    air = {(r["channel_id"], r["air_date"].day): (r["slots"], r["on_air_minutes"], r["scheduled_minutes"])
           for r in intervals.channel_daily_airtime(sched).collect()}
    assert air == {("c1", 15): (2, 360.0, 420.0), **{("c1", day): (1, 1440.0, 1440.0) for day in range(16, 22)},
                   ("c1", 22): (2, 1440.0, 1500.0), ("c2", 15): (1, 60.0, 60.0)}


def test_long_slots_count_on_every_day(spark, tmp_path):
    rows = [("s1", "swe", "c1", "p1", _fmt(0), _fmt(40 * 1440)), ("s2", "swe", "c2", "p1", _fmt(1440), "9999-12-31 00:00:00")]
    schedule = spark.createDataFrame(rows, BROADCAST_SCHEDULE)
    got = intervals.channel_daily_airtime(typed_broadcast_schedule(schedule))
    days = {c: sorted(r["air_date"] for r in got.collect() if r["channel_id"] == c) for c in ("c1", "c2")}
    assert days["c1"] == [BASE.date() + dt.timedelta(days=d) for d in range(41)]
    assert days["c2"] == days["c1"][1:]
    for table in TABLES:
        schedule.toPandas().to_parquet(tmp_path / f"{table}.parquet")
    assert_same(got, str(tmp_path), sql_text("channel_daily_airtime"))
