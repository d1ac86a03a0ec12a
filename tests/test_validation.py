"""Validation, enrichment and the headline reports on the hand-made sample."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airtime.functions import rules as R
from airtime.operators import reporting
from airtime.operators.enrichment import (VALIDITY_END_CLOSED, VALIDITY_END_DAY, VALIDITY_END_OPEN,
                                          attach_program_version, enriched_valid_events)
from airtime.operators.staging import (bounded_program_versions, typed_broadcast_schedule,
                                       typed_program_versions, typed_viewing_events)
from airtime.operators.validation import validate_events
from airtime.sources.tables import VIEWING_EVENTS, SchemaMismatch, conform
from tests import sample


@pytest.fixture(scope="module")
def judged(spark):
    ev, sc, pv = sample.frames(spark)
    validated = validate_events(typed_viewing_events(ev), typed_broadcast_schedule(sc))
    return validated, typed_program_versions(pv)


def test_each_invalid_session_breaks_its_rule(judged):
    validated, _ = judged
    got = {r["event_id"]: (r["validation_reason"], r["is_valid"], r["has_schedule_match"])
           for r in validated.collect()}
    assert got["evt_001"] == (None, True, True)
    assert got["evt_004"] == (None, True, True)
    assert got["evt_005"] == ("MISSING_END_TIME", False, False)
    assert got["evt_006"] == ("NEGATIVE_DURATION", False, True)
    assert got["evt_007"] == ("NO_SCHEDULE_MATCH", False, False)
    assert got["evt_008"] == ("INVALID_TENANT", False, False)
    counts = reporting.validation_counts(validated).first()
    assert tuple(counts) == (8, 4, 4)


def test_records_without_reasons_break_no_rule(judged):
    validated, _ = judged
    found = validated.select("is_valid", R.breaks_any(R.default_rules()).alias("broken"), R.breaks_any([]).alias("without_rules")).collect()
    assert {r.is_valid for r in found} == {True, False}
    assert all(r.broken != r.is_valid and not r.without_rules for r in found)


def test_minutes_completion_and_top_programs(judged):
    validated, versions = judged
    enriched = enriched_valid_events(validated, versions)
    got = {r["event_id"]: (r["viewing_duration_minutes"], r["completion_rate"]) for r in enriched.collect()}
    assert got == {"evt_001": (45.0, 75.0), "evt_002": (30.0, 66.67), "evt_003": (50.0, 83.33),
                   "evt_004": (15.0, 50.0)}
    top = [tuple(r) for r in reporting.top_programs(enriched).collect()]
    assert top == [(1, "prog_001", 95.0), (2, "prog_002", 30.0), (3, "prog_003", 15.0)]
    summary = reporting.validation_summary(reporting.validation_counts(validated),
                                           reporting.top_programs(enriched)).first()
    assert summary["top_3_programs_by_viewing_duration"][0]["program_id"] == "prog_001"


def test_bounded_versions_drop_open_versions(judged):
    validated, versions = judged
    bounded = bounded_program_versions(versions)
    assert [r["program_id"] for r in bounded.collect()] == ["prog_003"]
    enriched = enriched_valid_events(validated, bounded)
    top = [tuple(r) for r in reporting.top_programs(enriched).collect()]
    assert top == [(1, None, 125.0), (2, "prog_003", 15.0)]


def test_odd_rows_each_judged_alone(spark):
    # made up for the test: repeats, odd tenants, odd types, blank and reversed times
    base = ("p", "swe", "linear", "2025-01-15 20:30:00", "2025-01-15 20:40:00", "tv")
    rows = [
        ("a", "u", *base), ("a", "u", *base),
        ("b", "u", "p", "SWE", "linear", "2025-01-15 20:30:00", "2025-01-15 20:40:00", "tv"),
        ("c", "u", "p", " nor", "catchup", "2025-01-15 20:30:00", "2025-01-15 20:40:00", "tv"),
        ("d", "u", "p", None, "catchup", "2025-01-15 20:30:00", "2025-01-15 20:40:00", "tv"),
        ("e", "u", "p", "swe", "LINEAR", "2025-01-15 23:30:00", "2025-01-15 23:40:00", "tv"),
        ("f", "u", "p", "swe", "linear", None, "2025-01-15 20:40:00", "tv"),
        ("g", "u", "p", "swe", "linear", "2025-01-15 21:00:00", "2025-01-15 21:00:00", "tv"),
        ("h", "u", "p", "swe", "linear", "2025-01-15 20:00:00", "N/A", "tv"),
        ("i", "u", "p", "swe", "catchup", "2025-01-15 20:40:00", "2025-01-15 20:30:00", "tv"),
        ("j", "u", "p", "swe", "linear", "2025-01-15 22:00:00", " ", "tv"),
        ("k", "u", "p", "swe", None, "2025-01-15 20:30:00", "2025-01-15 20:40:00", "tv"),
    ]
    ev = spark.createDataFrame([(*r, dt.datetime(2025, 1, 16)) for r in rows], VIEWING_EVENTS)
    sc = spark.createDataFrame([("s1", "swe", "c1", "p", "2025-01-15 20:00:00", "2025-01-15 21:00:00"),
                                ("s2", "swe", "c1", "p", "2025-01-15 21:00:00", "2025-01-15 22:00:00")],
                               "schedule_id string, tenant string, channel_id string, program_id string, "
                               "broadcast_start string, broadcast_end string")
    out = validate_events(typed_viewing_events(ev), typed_broadcast_schedule(sc)).collect()
    assert len(out) == len(rows)
    by = {}
    for r in out:
        by.setdefault(r["event_id"], []).append(r["validation_reasons"])
    assert by["a"] == [[], []]
    assert by["b"] == [[R.INVALID_TENANT, R.NO_SCHEDULE_MATCH]]
    assert by["c"] == [[R.INVALID_TENANT]]
    assert by["d"] == [[R.INVALID_TENANT]]
    assert by["e"] == [[]]
    assert by["f"] == [[R.NO_SCHEDULE_MATCH]]
    assert by["g"] == [[]]
    assert by["h"] == [[R.MISSING_END_TIME]]
    assert by["i"] == [[R.NEGATIVE_DURATION]]
    assert by["j"] == [[R.MISSING_END_TIME, R.NO_SCHEDULE_MATCH]]
    assert by["k"] == [[]]


def test_schema_mismatch_fails(spark):
    bad = spark.createDataFrame([("x", 1)], "event_id string, user_id int")
    with pytest.raises(SchemaMismatch):
        conform(bad, VIEWING_EVENTS, "viewing_events")


def test_rules_can_be_chosen(judged, spark):
    ev, sc, _ = sample.frames(spark)
    three = R.default_rules(codes=(R.MISSING_END_TIME, R.NEGATIVE_DURATION, R.INVALID_TENANT))
    v = validate_events(typed_viewing_events(ev), typed_broadcast_schedule(sc), rules=three)
    assert v.filter(F.col("is_valid")).count() == 5


def test_shuffle_path_equals_broadcast_path(spark, sf_tiny):
    from airtime.plans import inputs

    def rows():
        return sorted((tuple(r) for r in inputs.enriched_valid(spark, sf_tiny).collect()), key=lambda t: tuple((x is None, str(x)) for x in t))

    expected = rows()
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    previous = [spark.conf.get(k, None) for k in keys]
    try:
        for key in keys:
            spark.conf.set(key, "-1")
        assert rows() == expected
    finally:
        for key, value in zip(keys, previous):
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_local_days_are_worked_out_before_versions_are_compared(spark):
    """A session meets all versions of its program, so what is known of the session alone is no part of the comparison."""
    events = spark.sql("SELECT string(id) AS content_id, timestamp_ntz '2025-01-31 22:30:00' AS start_time_ts FROM range(2)")
    versions = spark.sql("SELECT string(id % 2) AS program_id, 'T' AS program_title, 'G' AS genre, 30 AS program_duration_minutes, "
                         "date_add(date '2025-01-31', int(id / 2)) AS valid_from, date_add(date '2025-02-01', int(id / 2)) AS valid_to FROM range(6)")
    first = {VALIDITY_END_DAY: [0, 1], VALIDITY_END_CLOSED: [1], VALIDITY_END_OPEN: [1]}
    for end, days in first.items():
        found = attach_program_version(events, versions, end, zone="Europe/Vilnius")
        join = next(line for line in found._jdf.queryExecution().analyzed().toString().splitlines() if "Join LeftOuter" in line)
        assert "convert_timezone" not in join and "to_date" not in join
        assert sorted((r.content_id, (r.valid_from - dt.date(2025, 1, 31)).days) for r in found.collect()) == [(p, d) for p in "01" for d in days]
