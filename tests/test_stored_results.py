"""Jobs that store results: later runs, replaced inputs and text that must survive."""

from datetime import datetime

from pyspark.sql import functions as F

from airtime.operators.reporting import weekly_viewer_retention
from airtime.plans import daily, deliveries, inputs
from airtime.sources import sinks, tables
from airtime.streaming import viewing


def copy_tables(spark, source, target, **changed):
    for name in ("viewing_events", "broadcast_schedule", "program_metadata"):
        table = spark.read.parquet(f"{source}/{name}.parquet")
        changed.get(name, lambda t: t)(table).write.mode("overwrite").parquet(f"{target}/{name}.parquet")


def test_a_replaced_schedule_changes_the_next_result(spark, sf_tiny, tmp_path):
    folder = str(tmp_path)
    copy_tables(spark, sf_tiny, folder)
    assert inputs.validated(spark, folder).filter("has_schedule_match").count() > 0
    copy_tables(spark, sf_tiny, folder, broadcast_schedule=lambda t: t.limit(0))
    assert inputs.validated(spark, folder).filter("has_schedule_match").count() == 0
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_deliveries_are_merged_into_the_stored_table(spark, sf_tiny, tmp_path):
    events = tables.read_viewing_events(spark, sf_tiny)
    odd = F.crc32("event_id") % 2 == 1
    first = deliveries.merge_deliveries(spark, events.filter(odd), str(tmp_path)).count()
    both = deliveries.merge_deliveries(spark, events.filter(~odd), str(tmp_path))
    assert 0 < first < both.count() == events.select("event_id").distinct().count()
    again = deliveries.merge_deliveries(spark, events.filter(~odd), str(tmp_path))
    assert again.count() == events.select("event_id").distinct().count()


def test_a_rerun_day_without_valid_records_is_empty(spark, sf_tiny, tmp_path):
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    copy_tables(spark, sf_tiny, folder)
    rows = daily.rerun_event_date_partition(spark, folder, output_dir=out)
    day, others = str(rows.first()["event_date"]), daily.read_enriched(spark, f"{out}/enriched").count() - rows.count()
    copy_tables(spark, sf_tiny, folder, viewing_events=lambda t: t.withColumn("end_time", F.lit(None).cast("string")))
    assert daily.rerun_event_date_partition(spark, folder, day, out).count() == 0
    assert daily.read_enriched(spark, f"{out}/enriched").count() == others > 0


def test_csv_copies_keep_every_text(spark, tmp_path):
    """The texts are made up to hold what CSV treats specially."""
    texts = [" nor", "a ", 'say "so"', "back\\slash", "two\nlines", "comma, too", '\\"', "x"]
    sinks.write_csv_copy(spark.createDataFrame([(t, "end") for t in texts], "a string, b string"), str(tmp_path / "csv"))
    assert sorted(r.a for r in sinks.read_csv_copy(spark, str(tmp_path / "csv"), ["a", "b"]).collect()) == sorted(texts)


def test_csv_copies_are_compressed(spark, tmp_path):
    sinks.write_csv_copy(spark.range(3), str(tmp_path / "csv"))
    files = [f.name for f in (tmp_path / "csv").iterdir() if f.name.startswith("part-")]
    assert files and all(f.endswith(".csv.gz") for f in files)


def test_the_monitor_counts_files_in_any_order(spark, sf_tiny, tmp_path):
    row = tables.read_viewing_events(spark, sf_tiny).limit(1)
    for k, hour in enumerate((20, 3, 12, 3)):
        row.withColumn("received_at", F.lit(datetime(2025, 1, 5, hour)).cast("timestamp_ntz")).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    stream = viewing.viewing_stream(spark, str(tmp_path / "in"), 1)
    viewing.invalid_ratio_stream(stream, inputs.typed_schedule(spark, sf_tiny), str(tmp_path / "log"), str(tmp_path / "state"), state_partitions=2)
    found = viewing.invalid_ratio_result(spark, str(tmp_path / "log")).collect()
    assert {r.arrival_hour.hour: r.total_events for r in found} == {3: 2, 12: 1, 20: 1}


def test_viewers_come_back_in_later_weeks(spark):
    rows = [("a", "2025-01-06"), ("a", "2025-01-12"), ("a", "2025-01-20"), ("b", "2025-01-08"), ("c", "2025-01-13"), (None, "2025-01-13")]
    valid = spark.createDataFrame(rows, "user_id string, day string").select("user_id", F.col("day").cast("timestamp_ntz").alias("start_time_ts"))
    found = {(str(r.cohort_week), r.weeks_after): (r.active_viewers, r.cohort_viewers, r.retention_rate) for r in weekly_viewer_retention(valid).collect()}
    assert found == {("2025-01-06", 0): (2, 2, 1.0), ("2025-01-06", 2): (1, 2, 0.5), ("2025-01-13", 0): (1, 1, 1.0)}
