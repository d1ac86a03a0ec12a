"""Viewing records on their way into day folders: judged in time order and moved between tasks once."""

import pytest
from pyspark.sql import functions as F

from airtime.operators.staging import typed_broadcast_schedule, typed_viewing_events
from airtime.operators.validation import validate_events
from airtime.plans import daily
from airtime.sources import sinks
from tests import sample

STARTS = ["2025-01-15 19:59:59", "2025-01-15 20:00:00", "2025-01-15 20:59:59", "2025-01-15 21:00:00", "2025-01-15 22:00:00", "2025-03-01 05:00:00", None, "unknown"]


@pytest.mark.parametrize("end_inclusive", [False, True])
def test_records_in_time_order_get_the_same_verdicts(spark, end_inclusive):
    events = [(f"e{k % 5}", "u", program, tenant, kind, start, "2025-04-01 00:00:00", "tv") for kind in ("linear", "catchup", None)
              for program in ("prog_001", "prog_003", None) for tenant in ("swe", None) for k, start in enumerate(STARTS + STARTS[:2])]
    slots = sample.SLOTS + [("long", "swe", "ch", "prog_003", "2025-02-01 00:00:00", "9999-12-31 00:00:00"), ("open", "swe", "ch", "prog_001", "2025-01-15 20:30:00", None)]
    viewing, schedule, _ = sample.frames(spark, events, slots)
    joined, ordered = (validate_events(typed_viewing_events(viewing), typed_broadcast_schedule(schedule), None, end_inclusive, by_time=t) for t in (False, True))
    assert ordered.columns == joined.columns and ordered.filter("has_schedule_match").count() > 0
    assert sorted(map(str, ordered.collect())) == sorted(map(str, joined.collect()))


def test_a_day_of_records_is_in_few_tasks(spark, sf_tiny):
    schedule = typed_broadcast_schedule(spark.read.parquet(f"{sf_tiny}/broadcast_schedule.parquet"))
    events = typed_viewing_events(spark.read.parquet(f"{sf_tiny}/viewing_events.parquet")).repartition(8)
    spread = validate_events(events, schedule, by_time=True).select(F.spark_partition_id().alias("task"), F.to_date("start_time_ts").alias("day")).distinct().collect()
    # Tasks share only the days at their borders.
    assert len(spread) < len({r.day for r in spread}) + len({r.task for r in spread})


def test_the_daily_run_moves_records_once(spark, tmp_path, monkeypatch):
    sample.write_tables(spark, str(tmp_path / "in"))
    monkeypatch.setattr(sinks, "_by_partition", lambda *_: pytest.fail("records were moved again"))
    paths = daily.run_event_processing(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert {r.event_id for r in daily.read_enriched(spark, paths["enriched"]).collect()} == {"evt_001", "evt_002", "evt_003", "evt_004"}
