"""Deliveries, writers and readers, the gate, and the shape of the plans."""

import datetime as dt
import hashlib
import json
import os
import random

import pytest
from pyspark.sql import functions as F
from airtime.operators import quality
from airtime.operators.enrichment import VALIDITY_END_CLOSED, VALIDITY_END_OPEN
from airtime.plans import catalog, daily
from airtime.sources import sinks, summary_json
from airtime.sources.tables import VIEWING_EVENTS, read_source_table
from tests import sample

T0 = dt.datetime(2025, 1, 15, 20)


def _deliveries(spark):
    # made up for the test: one session sent open, then closed, then repeated; ties on arrival
    rows = [
        ("e1", "u1", "p", "swe", "linear", "2025-01-15 20:00:00", None, "tv", T0),
        ("e1", "u1", "p", "swe", "linear", "2025-01-15 20:00:00", "2025-01-15 20:30:00", "tv", T0 + dt.timedelta(hours=1)),
        ("e1", "u1", "p", "swe", "linear", "2025-01-15 20:00:00", "2025-01-15 20:30:00", "tv", T0 + dt.timedelta(hours=1)),
        ("e2", None, "p", "fin", "catchup", "2025-01-15 20:00:00", "2025-01-15 20:10:00", "tv", T0),
        ("e2", "u2", "p", "fin", "catchup", "2025-01-15 20:00:00", "2025-01-15 20:10:00", "tv", T0),
        ("e3", "u3", "p", "nor", "linear", "2025-01-15 20:00:00", "2025-01-15 20:10:00", None, T0),
    ]
    return rows, spark.createDataFrame(rows, VIEWING_EVENTS)


def test_summary_reader_tolerates_shapes(spark, tmp_path):
    # made up for the test: summary part files in every shape, one with a bad line
    folder = tmp_path / "summary"
    folder.mkdir()
    (folder / "part-0.json").write_text(json.dumps({"total_events_processed": 8, "valid_events": 4,
                                                    "invalid_events": 4}) + "\n")
    (folder / "part-1.json").write_text("")
    (folder / "part-2.json").write_text(json.dumps({"valid_events": 5, "invalid_events": None}, indent=2))
    (folder / "part-3.json").write_text(json.dumps([{"top_3_programs_by_viewing_duration": [
        {"program_id": None, "total_viewing_minutes": "125.0"}, {"program_id": "p", "total_viewing_minutes": 15}]}]))
    (folder / "part-4.json").write_text("{broken\n" + json.dumps({"total_events_processed": 9}) + "\n")
    row = summary_json.read_summary(spark, str(folder)).first()
    assert (row["total_events_processed"], row["valid_events"], row["invalid_events"]) == (9, 5, 4)
    top = [(e["program_id"], e["total_viewing_minutes"]) for e in row["top_3_programs_by_viewing_duration"]]
    assert top == [(None, 125.0), ("p", 15.0)]
    empty = tmp_path / "empty"
    empty.mkdir()
    (empty / "part-0.json").write_text("not json at all\n")
    with pytest.raises(summary_json.NoSummaryRecord):
        summary_json.read_summary(spark, str(empty))


def _checksums(folder):
    out = {}
    for root, _, files in os.walk(folder):
        for f in files:
            if f.endswith(".parquet"):
                p = os.path.join(root, f)
                out[p] = hashlib.sha1(open(p, "rb").read()).hexdigest()
    return out


def test_daily_run_writes_outputs_and_reruns_one_partition(spark, tmp_path):
    data = str(tmp_path / "tables")
    events = sample.EVENTS + [("evt_009", "user_1", "prog_002", "fin", "catchup", "2025-01-16 08:00:00",
                               "2025-01-16 08:30:00", "tv")]
    sample.write_tables(spark, data, events=events)
    out = str(tmp_path / "out")
    paths = daily.run_event_processing(spark, data, out, write_csv=True)
    assert spark.read.parquet(paths["valid"]).count() + spark.read.parquet(paths["invalid"]).count() == 9
    summary = json.loads(open([os.path.join(paths["summary"], f) for f in os.listdir(paths["summary"])
                               if f.endswith(".json")][0]).read())
    assert summary["top_3_programs_by_viewing_duration"][0] == {"program_id": "prog_001",
                                                                 "total_viewing_minutes": 95.0}
    csv_rows = spark.read.option("header", True).csv(paths["validated_csv"]).collect()
    assert {r["reasons"] for r in csv_rows} >= {"MISSING_END_TIME", "INVALID_TENANT"}
    before = _checksums(paths["enriched"])
    other = {p: h for p, h in before.items() if "event_date=2025-01-15" in p}
    rerun = daily.rerun_event_date_partition(spark, data, "2025-01-16", output_dir=out)
    assert [r["event_id"] for r in rerun.collect()] == ["evt_009"]
    after = _checksums(paths["enriched"])
    assert {p: h for p, h in after.items() if p in other} == other


def test_gate_passes_and_fails(spark):
    v = spark.createDataFrame([(True,)] * 19 + [(False,)], "is_valid boolean")
    o = spark.createDataFrame([(True,), (False,)], "is_severe_overlap boolean")
    d = spark.createDataFrame([("t", "g", 1, True)] * 99 + [("t", None, 1, True), ("t", None, 1, False)],
                              "program_title string, genre string, program_duration_minutes int, is_current boolean")
    rows = {r["check"]: r for r in quality.quality_gate(v, o, d, severe_threshold=2).collect()}
    assert rows["invalid_ratio"]["observed"] == 0.05 and rows["invalid_ratio"]["passed"]
    assert rows["severe_overlaps"]["passed"]
    assert rows["metadata_completeness"]["observed"] == 0.99 and rows["metadata_completeness"]["passed"]
    quality.enforce_gate(quality.quality_gate(v, o, d, severe_threshold=2))
    failing = quality.quality_gate(v.limit(0), o, d, severe_threshold=1)
    got = {r["check"]: r["passed"] for r in failing.collect()}
    assert got == {"invalid_ratio": False, "severe_overlaps": False, "metadata_completeness": True}
    with pytest.raises(quality.QualityCheckFailed, match="invalid_ratio, severe_overlaps"):
        quality.enforce_gate(failing)


@pytest.mark.parametrize("name", ["validated_events", "enriched_valid_events", "schedule_overlap_report",
                                  "overlap_conflict_groups", "program_dimension_build", "top_programs_per_tenant",
                                  "slot_audience", "event_redelivery_merge", "program_version_integrity"])
def test_plans_stay_in_the_jvm_and_never_pair_everything(spark, sf_tiny, name):
    df = catalog.QUERIES[name](spark, sf_tiny)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, forbidden


def test_a_published_result_is_read_by_name(spark):
    result = sinks.publish(spark.createDataFrame([(1, "a", True)], "id int, name string, other boolean"), "published_result")
    assert read_source_table(spark, "published_result", ["name", "id"]).collect() == result.select("name", "id").collect()
    with pytest.raises(ValueError):
        sinks.publish(result, "published_result", "file")


def test_the_version_audit_follows_the_lookup(spark):
    row = spark.createDataFrame([("e", "p")], "event_id string, program_id string").withColumns({
        "start_time_ts": F.lit("2025-01-31 20:00:00").cast("timestamp_ntz"), "valid_from": F.lit("2025-01-01").cast("date"), "valid_to": F.lit("2025-01-31").cast("date")})
    assert quality.audit_scd2_window(row).count() == 0
    assert quality.audit_scd2_window(row, VALIDITY_END_CLOSED).count() == quality.audit_scd2_window(row, VALIDITY_END_OPEN).count() == 1
