"""Streams over several arriving files equal their batch counterparts and survive restarts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from airtime.operators.staging import typed_broadcast_schedule, typed_viewing_events
from airtime.operators.validation import validate_events
from airtime.sources import sinks
from airtime.sources.tables import VIEWING_EVENTS
from airtime.streaming import viewing as sv
from tests import sample

T0 = dt.datetime(2025, 1, 15, 20)


def _arrivals():
    # made up for the test: sessions with re-deliveries spread over three files
    rows = []
    for i, e in enumerate(sample.EVENTS):
        rows.append((*e, T0 + dt.timedelta(hours=i)))
    rows.append((*sample.EVENTS[0][:6], "2025-01-15 20:50:00", "tv", T0 + dt.timedelta(hours=30)))
    rows.append((*sample.EVENTS[4][:6], "2025-01-15 19:40:00", "mobile", T0 + dt.timedelta(hours=9)))
    rows.append((*sample.EVENTS[1], T0 + dt.timedelta(hours=40)))
    return sorted(rows, key=lambda r: r[-1])


@pytest.fixture()
def arrivals(spark, tmp_path):
    rows = _arrivals()
    folder = tmp_path / "arrivals"
    for n, chunk in enumerate((rows[:4], rows[4:8], rows[8:])):
        spark.createDataFrame(chunk, VIEWING_EVENTS).coalesce(1).write.parquet(str(folder / f"part{n}"))
    return rows, str(folder / "part*"), tmp_path


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


def _stream(spark, pattern):
    return sv.viewing_stream(spark, pattern, max_files_per_trigger=1)


def _schedule(spark):
    _, sc, _ = sample.frames(spark)
    return typed_broadcast_schedule(sc)


def test_validation_stream_equals_batch_and_restarts_cleanly(spark, arrivals):
    rows, pattern, tmp = arrivals
    out = tmp / "validation"
    for _ in range(2):
        sv.validate_stream(_stream(spark, pattern), _schedule(spark), str(out / "valid"),
                           str(out / "quarantine"), str(out / "checkpoint"))
    got = _sorted(sv.validated_sinks(spark, str(out / "valid"), str(out / "quarantine")).collect())
    batch = validate_events(typed_viewing_events(spark.createDataFrame(rows, VIEWING_EVENTS)), _schedule(spark))
    assert got == _sorted(batch.collect())
    batches = spark.read.parquet(str(out / "valid")).select(sv.BATCH).unionByName(
        spark.read.parquet(str(out / "quarantine")).select(sv.BATCH))
    assert batches.distinct().count() == 3


def test_batches_are_stored_where_they_were_judged(spark, arrivals, monkeypatch):
    monkeypatch.setattr(sinks, "_by_partition", lambda *_: pytest.fail("records were moved again"))
    rows, pattern, tmp = arrivals
    sv.validate_stream(_stream(spark, pattern), _schedule(spark), f"{tmp}/valid", f"{tmp}/quarantine", f"{tmp}/checkpoint")
    assert sv.validated_sinks(spark, f"{tmp}/valid", f"{tmp}/quarantine").count() == len(rows)


def test_hourly_minutes_and_monitor(spark, arrivals):
    rows, pattern, tmp = arrivals
    sv.hourly_program_minutes_stream(_stream(spark, pattern), _schedule(spark), str(tmp / "h"), str(tmp / "hc"))
    got = {(r["window_start"], r["content_id"]): (r["sessions"], r["total_viewing_minutes"])
           for r in sv.hourly_minutes_result(spark, str(tmp / "h")).collect()}
    # evt_001 counts once (its re-delivery 30 h later is too late); evt_002's repeat at 40 h too
    assert got[(dt.datetime(2025, 1, 15, 20), "prog_001")] == (2, 95.0)
    assert got[(dt.datetime(2025, 1, 15, 21), "prog_002")] == (1, 30.0)
    # the last arrival (40 h after the first) closes every hour of the 15th
    assert all(r["is_final"] for r in sv.hourly_minutes_result(spark, str(tmp / "h")).collect())
    # a file that comes late with a record from within its allowance still counts
    late = (*sample.EVENTS[1][:5], "2025-01-15 21:05:00", "2025-01-15 21:15:00", "tv", T0 + dt.timedelta(hours=2))
    spark.createDataFrame([late], VIEWING_EVENTS).coalesce(1).write.parquet(str(tmp / "arrivals" / "part9"))
    sv.hourly_program_minutes_stream(_stream(spark, pattern), _schedule(spark), str(tmp / "h"), str(tmp / "hc"))
    final = {(r["window_start"].hour, r["content_id"]): r["total_viewing_minutes"] for r in sv.hourly_minutes_result(spark, str(tmp / "h")).filter("is_final").collect()}
    assert final[21, "prog_002"] == 40.0 and final[20, "prog_001"] == 95.0
    sv.invalid_ratio_stream(_stream(spark, pattern), _schedule(spark), str(tmp / "m"), str(tmp / "mc"))
    mon = sv.invalid_ratio_result(spark, str(tmp / "m"))
    assert mon.agg(F.sum("total_events")).first()[0] == len(rows) + 1
    assert mon.filter(F.col("alert")).count() == mon.filter(F.col("invalid_events") > 0).count()


def test_seen_sessions_are_kept_on_disk(spark, arrivals):
    """State files of a store that holds all its rows in memory end in .delta or .snapshot."""
    _, source, tmp = arrivals
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    sv.dedup_stream(sv.viewing_stream(spark, source, 1), str(tmp / "first"), str(tmp / "state"), state_partitions=2)
    kinds = {f.suffix for f in (tmp / "state" / "state").rglob("*.*") if not f.name.startswith(".")}
    assert ".changelog" in kinds and not kinds & {".delta", ".snapshot"}
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before
