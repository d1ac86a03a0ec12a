"""Jobs that load day by day, publish after an audit or start from CSV files."""

import os
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from airtime.errors import PipelineError
from airtime.operators.quality import QualityCheckFailed
from airtime.operators.scd2 import build_dimension, upsert_by_key
from airtime.plans import daily, inputs, loads
from airtime.plans.dimension import load_snapshots
from airtime.sources import sinks, tables
from airtime.sources.load_store import KeyedStore
from tests import sample
from tests.oracle import normalized


def files(folder):
    return {os.path.join(root, f) for root, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_run_dates_change_just_after_three(spark):
    times = {"2025-01-05 03:00:00": "2025-01-05", "2025-01-05 03:00:00.000001": "2025-01-06", "2025-01-05 23:59:59": "2025-01-06", "2025-01-06 00:00:00": "2025-01-06"}
    found = spark.createDataFrame([(t,) for t in times], "t string").select("t", loads.run_date(F.col("t").cast("timestamp_ntz")).cast("string"))
    assert dict(found.collect()) == times


def test_loads_add_only_what_is_new(spark, sf_tiny, tmp_path):
    store = str(tmp_path / "store")
    first = loads.load_arrivals(spark, sf_tiny, store, through="2025-02-10")
    early, kept = first.rows().count(), files(f"{store}/rows")
    assert first.rows().agg(F.max("received_at")).first()[0] <= datetime(2025, 2, 10, 3)
    # Rows of a load that stopped before it counted.
    first.write(inputs.enriched_valid(spark, sf_tiny).limit(5).withColumn("event_date", F.to_date("start_time_ts")))
    assert first.rows().count() == early
    report = loads.incremental_event_load(spark, sf_tiny, store).collect()
    again = loads.incremental_event_load(spark, sf_tiny, store).collect()
    assert normalized(again) == normalized(report) and kept < files(f"{store}/rows")
    expected = inputs.enriched_valid(spark, sf_tiny)
    stored = first.rows().select(expected.columns)
    assert 0 < early < stored.count() and normalized(stored.collect()) == normalized(expected.collect())
    last = {}
    for r in sorted(report, key=lambda r: r.run_date):
        last[r.event_date] = last.get(r.event_date, 0) + r.new_rows
        assert r.partition_rows == last[r.event_date]


def test_a_load_moves_records_once(spark, sf_tiny, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "_by_partition", lambda *_: pytest.fail("records were moved again"))
    assert loads.load_arrivals(spark, sf_tiny, str(tmp_path)).rows().count() == inputs.enriched_valid(spark, sf_tiny).count() > 0


def test_only_clean_days_are_published(spark, tmp_path):
    data, store = str(tmp_path / "tables"), str(tmp_path / "store")
    events = sample.EVENTS + [("evt_009", "user_1", "prog_002", "fin", "catchup", "2025-01-16 08:00:00", "2025-01-16 08:30:00", "tv"),
                              ("evt_010", "user_1", "prog_002", "fin", "catchup", None, "2025-01-16 08:30:00", "tv")]
    sample.write_tables(spark, data, events=events)
    batch = inputs.enriched_all(spark, data)
    report = {str(r.event_date): tuple(r)[1:] for r in loads.publish_audited(batch, store, enforce=True).collect()}
    assert report == {"2025-01-15": (8, 0, True), "2025-01-16": (1, 0, True), "None": (1, 0, True)}
    wrong = F.col("event_id") == "evt_001"
    changed = batch.withColumns({"viewing_duration_minutes": F.col("viewing_duration_minutes") + F.when(wrong, 1).otherwise(0), "device_type": F.lit("new")})
    with pytest.raises(QualityCheckFailed, match="2025-01-15$"):
        loads.publish_audited(changed, store, enforce=True)
    seen = {r.event_id: r.device_type for r in loads.read_published(spark, store, batch.schema).collect()}
    assert len(seen) == 10 and {i for i, d in seen.items() if d == "new"} == {"evt_009", "evt_010"}


def write_csv(folder, name, header, rows):
    """Made-up deliveries, written by hand so that quotes and line breaks are as a source would send them."""
    os.makedirs(folder, exist_ok=True)
    quoted = ["" if v is None else '"' + v.replace('"', '""') + '"' for row in rows for v in row]
    lines = [",".join(header)] + [",".join(quoted[k:k + len(header)]) for k in range(0, len(quoted), len(header))]
    with open(f"{folder}/{name}.csv", "w", newline="") as out:
        out.write("\n".join(lines) + "\n")


def write_delivery(folder, events=None):
    columns = {n: [f.name for f in tables.SCHEMAS[n] if f.name != "received_at"] for n in tables.SCHEMAS}
    rows = {"viewing_events": sample.EVENTS if events is None else events, "broadcast_schedule": sample.SLOTS, "program_metadata": sample.VERSIONS}
    for name, table in rows.items():
        write_csv(folder, name, columns[name][::-1], [row[::-1] for row in table])
    return folder


def test_csv_files_keep_every_character(spark, tmp_path):
    device = ' set-top\r\nbox, "4k"\\ \n'
    events = [(*e[:7], device) for e in sample.EVENTS[:2]] + [(*sample.EVENTS[2][:7], "")]
    found = daily.csv_daily_run(spark, write_delivery(str(tmp_path / "in"), events), str(tmp_path / "out"))
    assert {r.event_id: r.device_type for r in found.collect()} == {"evt_001": device, "evt_002": device, "evt_003": None}
    assert "received_at" not in found.columns


@pytest.mark.parametrize("fault", ["missing", "empty", "no rows", "no column"])
def test_a_faulty_csv_file_stops_the_run_before_any_output(spark, tmp_path, fault):
    folder, out = write_delivery(str(tmp_path / "in")), str(tmp_path / "out")
    header = [f.name for f in tables.PROGRAM_METADATA]
    if fault == "missing":
        os.rename(f"{folder}/program_metadata.csv", f"{folder}/other.csv")
    elif fault == "empty":
        open(f"{folder}/program_metadata.csv", "w").close()
    elif fault == "no rows":
        write_csv(folder, "program_metadata", header, [])
    else:
        write_csv(folder, "program_metadata", header[:-1], [v[:-1] for v in sample.VERSIONS])
    with pytest.raises((PipelineError, AnalysisException)):
        daily.csv_daily_run(spark, folder, out)
    assert not os.path.exists(out)


def test_a_merge_touches_only_its_buckets(spark, tmp_path):
    store = str(tmp_path / "store")
    rows = spark.range(400).selectExpr("concat('k', id) AS key", "id AS value", "timestamp_ntz'2025-01-01 00:00:00' AS at")
    table = KeyedStore(spark, store, rows.schema, "key", 16)
    table.merge(rows, lambda old, new: upsert_by_key(old, new, "key"))
    before = files(f"{store}/rows")
    change = rows.limit(0).unionByName(spark.createDataFrame([("k7", -7), ("new", -1)], "key string, value long").withColumn("at", F.lit(None).cast("timestamp_ntz")))
    again = KeyedStore(spark, store, rows.schema, "key", 99)
    again.merge(change, lambda old, new: upsert_by_key(old, new, "key"))
    found = dict(again.rows().select("key", "value").collect())
    assert found == {f"k{i}": i for i in range(400)} | {"k7": -7, "new": -1}
    added = files(f"{store}/rows") - before
    assert before < files(f"{store}/rows") and len({os.path.dirname(f) for f in added}) == len(again.touched(change)) <= 2
    again.merge(change.limit(0), lambda old, new: new)
    assert again.rows().count() == 401


def test_new_snapshots_are_loaded_into_the_stored_dimension(spark, sf_tiny, tmp_path):
    staged, store = inputs.staged_snapshots(spark, sf_tiny), str(tmp_path)
    cut = staged.selectExpr("percentile_approx(unix_micros(cast(extracted_at AS timestamp)), array(0.5, 0.98))").first()[0]
    at = F.unix_micros(F.col("extracted_at").cast("timestamp"))
    for limit in (*cut, None):
        known = staged if limit is None else staged.filter(at <= limit)
        before = files(store)
        found = load_snapshots(known, store)
        assert normalized(found.collect()) == normalized(build_dimension(known).select(found.columns).collect())
        assert before < files(store)
    before = files(f"{store}/dimension/rows")
    load_snapshots(staged, store)
    assert files(f"{store}/dimension/rows") == before
