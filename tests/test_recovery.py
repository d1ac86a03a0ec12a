"""Jobs that correct what earlier runs stored, and the comparison of the two branches."""

import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from airtime.plans import daily, deliveries, erasure, inputs
from airtime.session import stored
from airtime.sources.load_store import KeyedStore
from tests import sample
from tests.oracle import normalized


def files(folder):
    return {os.path.join(root, f) for root, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_the_quarantine_keeps_only_open_sessions(spark, tmp_path):
    data, store = str(tmp_path / "tables"), str(tmp_path / "store")
    sample.write_tables(spark, data)

    def run():
        report = {r.event_id: (r.quarantined_rows, r.recovered, r.open_reason) for r in deliveries.quarantine_recovery(spark, data, store).collect()}
        held = KeyedStore(spark, store, inputs.validated(spark, data).schema, "event_id").rows()
        assert normalized(held.collect()) == normalized(inputs.validated(spark, data).filter(~F.col("is_valid") & F.col("event_id").isin([e for e, r in report.items() if not r[1]])).collect())
        return report

    first = run()
    assert set(first) == {"evt_005", "evt_006", "evt_007", "evt_008"} and first["evt_005"] == (1, False, "MISSING_END_TIME")
    before = files(store)
    assert run() == first and files(store) == before
    # The missing end is delivered later; another session is delivered again as it was.
    later = [(*e[:6], "2025-01-15 19:30:00", e[7]) for e in sample.EVENTS if e[0] == "evt_005"] + [e for e in sample.EVENTS if e[0] == "evt_008"]
    new, _, _ = sample.frames(spark, events=later)
    new.withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 1 DAY")).write.mode("append").parquet(f"{data}/viewing_events.parquet")
    second = run()
    assert second["evt_005"] == (1, True, None) and second["evt_008"] == (2, False, "INVALID_TENANT") and len(second) == 4


def test_erased_viewers_leave_all_stores_and_stay_out(spark, tmp_path):
    data, out = str(tmp_path / "tables"), str(tmp_path / "out")
    events = sample.EVENTS + [("evt_009", None, "prog_002", "fin", "catchup", "2025-01-16 08:00:00", "2025-01-16 08:30:00", "tv"),
                              ("evt_010", "user_456", "prog_002", "fin", "catchup", "2025-01-17 08:00:00", "2025-01-17 08:30:00", "tv"),
                              ("evt_011", "user_456", "prog_002", "fin", "catchup", None, None, "tv")]
    sample.write_tables(spark, data, events=events)
    daily.run_event_processing(spark, data, out)
    stores = erasure.event_stores(out)

    def held():
        return {name: {r.event_id for r in spark.read.schema("event_id string").parquet(path).collect()} for name, path in stores.items()}

    before, untouched = held(), {f for p in stores.values() for f in files(f"{p}/event_date=2025-01-16")}
    gone = {e[0] for e in events if e[1] == "user_456"}
    viewers = spark.createDataFrame([("user_456",), ("user_456",), (None,), ("nobody",)], "user_id string")
    report = {(r.store, str(r.event_date)): (r.erased_rows, r.remaining_rows) for r in erasure.erase_viewers(spark, viewers, out).collect()}
    assert report == {("valid", "2025-01-15"): (1, 3), ("valid", "2025-01-17"): (1, 0), ("enriched", "2025-01-15"): (1, 3), ("enriched", "2025-01-17"): (1, 0),
                      ("invalid", "2025-01-15"): (2, 2), ("invalid", "None"): (1, 0)}
    assert held() == {name: ids - gone for name, ids in before.items()}
    assert untouched and all(os.path.exists(f) for f in untouched)
    assert erasure.erase_viewers(spark, viewers, out).count() == 0
    daily.run_event_processing(spark, data, out)
    daily.rerun_event_date_partition(spark, data, "2025-01-17", out)
    assert held() == {name: ids - gone for name, ids in before.items()}


def test_erasing_writes_what_stays_only_once(spark, tmp_path, monkeypatch):
    data, out, written = str(tmp_path / "tables"), str(tmp_path / "out"), []
    sample.write_tables(spark, data)
    daily.run_event_processing(spark, data, out)
    monkeypatch.setattr(erasure, "stored", lambda df, name: (written.append(name), stored(df, name))[1])
    assert erasure.erase_viewers(spark, spark.createDataFrame([("user_456",)], "user_id string"), out).count() == 3
    assert written == ["new_erasures"]


def test_branches_are_compared_record_by_record(spark, sf_tiny, tmp_path):
    data = str(tmp_path)
    for name in ("viewing_events", "broadcast_schedule", "program_metadata", "program_snapshots"):
        table = spark.read.parquet(f"{sf_tiny}/{name}.parquet")
        # Each record gets an id of its own, by which both branches' full outputs can be compared.
        table = table.withColumn("event_id", F.monotonically_increasing_id().cast("string")) if name == "viewing_events" else table
        table.write.parquet(f"{data}/{name}.parquet")
    branches = []
    for rows in (inputs.enriched_valid(spark, data), daily.models_fact_build(spark, data, output_dir=f"{data}/models")):
        kept = defaultdict(lambda: [None, set()])
        for r in rows.collect():
            kept[r.event_id][0] = r.viewing_duration_minutes
            kept[r.event_id][1].add((r.program_title, r.genre, r.program_duration_minutes))
        branches.append(kept)
    script, models = branches
    expected = Counter()
    for r in inputs.typed_events(spark, data).select("event_id", F.to_date("start_time_ts").alias("day")).collect():
        a, b = script.get(r.event_id), models.get(r.event_id)
        if a and b:
            expected.update((r.day, name) for name, x, y in zip(("minutes", "metadata"), a, b) if x != y)
        elif a or b:
            expected[r.day, "only_script" if a else "only_models"] += 1
    found = {(r.event_date, r.difference): r.records for r in daily.branch_reconciliation(spark, data).collect()}
    assert found == expected and {d for _, d in found} >= {"only_models", "metadata"}
