"""The presets reproduce the alternative behaviours on the hand-made sample."""

import datetime as dt
import json
import os

import pytest

from airtime.operators import quality
from airtime.options import DEFAULT, MODELS, SCRIPT
from airtime.plans import daily, inputs
from tests import sample


def _summary(path):
    part = [f for f in os.listdir(path) if f.endswith(".json")][0]
    return json.loads(open(os.path.join(path, part)).read())


def test_script_preset_reproduces_the_recorded_summary(spark, tmp_path):
    data = str(tmp_path / "tables")
    sample.write_tables(spark, data)
    paths = daily.run_event_processing(spark, data, str(tmp_path / "out"), options=SCRIPT)
    summary = _summary(paths["summary"])
    assert (summary["total_events_processed"], summary["valid_events"], summary["invalid_events"]) == (8, 4, 4)
    assert summary["top_3_programs_by_viewing_duration"] == [
        {"program_id": None, "total_viewing_minutes": 125.0},
        {"program_id": "prog_003", "total_viewing_minutes": 15.0}]
    rates = {r["event_id"]: r["completion_rate"] for r in daily.read_enriched(spark, paths["enriched"]).collect()}
    assert rates == {"evt_001": 100.0, "evt_002": 100.0, "evt_003": 100.0, "evt_004": 50.0}


def test_models_rules_let_unscheduled_linear_viewing_through(spark, tmp_path):
    data = str(tmp_path / "tables")
    sample.write_tables(spark, data)
    paths = daily.run_event_processing(spark, data, str(tmp_path / "out"),
                                       options=MODELS)
    summary = _summary(paths["summary"])
    assert (summary["valid_events"], summary["invalid_events"]) == (5, 3)
    top = [(e["program_id"], e["total_viewing_minutes"]) for e in summary["top_3_programs_by_viewing_duration"]]
    assert top == [("prog_001", 95.0), ("prog_002", 30.0), ("prog_004", 30.0)]
    stored = {r.event_id: r for r in daily.read_enriched(spark, paths["enriched"]).collect()}
    assert stored["evt_001"].start_time_ts == dt.datetime(2025, 1, 15, 18)  # 20:00 in Vilnius
    assert stored["evt_001"].program_title == "News Hour"


def test_daily_processing_starts_from_csv_exports_without_arrival_stamps(spark, tmp_path):
    events, slots, versions = sample.frames(spark)
    for name, df in (("viewing_events", events.drop("received_at")), ("broadcast_schedule", slots), ("program_metadata", versions)):
        df.coalesce(1).write.option("header", True).csv(str(tmp_path / "csv" / f"{name}.csv"))
    sample.write_tables(spark, str(tmp_path / "parquet"))
    found = []
    for kind in ("csv", "parquet"):
        paths = daily.run_event_processing(spark, str(tmp_path / kind), str(tmp_path / f"out-{kind}"), options=DEFAULT.with_(file_format=kind))
        found.append((_summary(paths["summary"]), sorted(map(str, daily.read_enriched(spark, paths["enriched"]).drop("received_at").collect()))))
    assert found[0] == found[1] and found[0][0]["total_events_processed"] == 8


def test_audits_can_stop_a_run(spark, tmp_path):
    data = str(tmp_path / "tables")
    sample.write_tables(spark, data)
    validated, enriched = inputs.validated(spark, data), inputs.enriched_all(spark, data)
    assert quality.validation_audit_suite(validated, enriched, enforce=True).count() == 0
    with pytest.raises(quality.QualityCheckFailed):
        quality.validation_audit_suite(validated, enriched.withColumn("viewing_duration_minutes", enriched.viewing_duration_minutes + 1), enforce=True)
