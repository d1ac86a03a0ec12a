"""The Type 2 dimension: change rules, conflicts, incremental loads and replay."""

import datetime as dt
import os
import random
from functools import reduce

import pytest

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.operators import scd2
from airtime.operators.staging import staged_program_snapshots
from airtime.plans.dimension import dimension_daily_replay, events_enriched_from_dimension
from airtime.sources.tables import PROGRAM_SNAPSHOTS

D0 = dt.date(2025, 1, 1)


def _snap(pid, day, title, genre="Drama", dur="45", extracted=None):
    d = D0 + dt.timedelta(days=day)
    ext = extracted or dt.datetime.combine(d + dt.timedelta(days=1), dt.time(3))
    return (pid, title, genre, dur, d.isoformat(), ext)


def _staged(spark, rows):
    return staged_program_snapshots(spark.createDataFrame(rows, PROGRAM_SNAPSHOTS))


def _rows(df):
    return sorted(tuple(r) for r in df.select(*scd2.DIMENSION_COLUMNS).collect())


def test_collapse_conflicts_and_bounds(spark):
    rows = [_snap("p1", 0, "A"), _snap("p1", 7, "A"), _snap("p1", 14, "B"), _snap("p1", 21, "A"),
            _snap("p1", 21, "A"),                      # identical repeat counts once
            _snap("p2", 0, "X"), _snap("p2", 3, "X", genre=None), _snap("p2", 5, "X", genre=None),
            _snap("p3", 0, "Q"), _snap("p3", 0, "q"),  # conflicting same-day rows are rejected
            _snap("p3", 4, "Q"),
            ("p4", "Z", "Drama", "45", "not a date", dt.datetime(2025, 1, 2))]
    dim = {(r["program_id"], r["valid_from"]): r for r in scd2.build_dimension(_staged(spark, rows)).collect()}
    p1 = sorted(k[1] for k in dim if k[0] == "p1")
    assert p1 == [D0, D0 + dt.timedelta(days=14), D0 + dt.timedelta(days=21)]
    assert dim[("p1", D0)]["valid_to"] == D0 + dt.timedelta(days=13)
    assert dim[("p1", D0 + dt.timedelta(days=21))]["valid_to"] == dt.date(9999, 12, 31)
    assert dim[("p1", D0 + dt.timedelta(days=21))]["is_current"]
    assert sorted(k[1] for k in dim if k[0] == "p2") == [D0, D0 + dt.timedelta(days=3)]
    assert sorted(k[1] for k in dim if k[0] == "p3") == [D0 + dt.timedelta(days=4)]
    assert not any(k[0] == "p4" for k in dim)
    conflicts = scd2.snapshot_conflicts(_staged(spark, rows)).collect()
    assert [(r["program_id"], r["distinct_values"], r["rows"]) for r in conflicts] == [("p3", 2, 2)]


def test_row_hash_skips_nulls(spark):
    rows = [_snap("p1", 0, "A", genre=None, dur="45"), _snap("p1", 1, "A", genre="45", dur="")]
    hashes = [r["row_hash"] for r in scd2.scd2_row_hash(_staged(spark, rows)).collect()]
    assert hashes[0] == hashes[1]


history_rows = st.lists(
    st.tuples(st.sampled_from(["p1", "p2", "p3"]), st.integers(0, 30), st.sampled_from(["A", "B", "C"]),
              st.integers(0, 40)),
    min_size=1, max_size=40)


@settings(max_examples=4, deadline=None)
@given(history_rows, st.integers(0, 45))
def test_incremental_load_equals_rebuild_for_any_cutoff(spark, raw, cutoff_day):
    rows = [_snap(p, d, t, extracted=dt.datetime(2025, 1, 1, 3) + dt.timedelta(days=late))
            for p, d, t, late in raw]
    staged = _staged(spark, rows)
    cutoff = dt.datetime(2025, 1, 1) + dt.timedelta(days=cutoff_day)
    before = staged.filter(F.col("extracted_at") < F.lit(cutoff))
    batch = staged.filter(F.col("extracted_at") >= F.lit(cutoff))
    dim1, store1 = scd2.incremental_load(scd2.build_dimension(before), before, batch)
    expected = _rows(scd2.build_dimension(staged))
    assert _rows(dim1) == expected
    again, _ = scd2.incremental_load(dim1, store1, batch)
    assert _rows(again) == expected


@settings(max_examples=3, deadline=None)
@given(history_rows)
def test_replay_state_after_each_day_equals_build_so_far(spark, raw):
    rows = [_snap(p, d, t, extracted=dt.datetime(2025, 1, 1, 3) + dt.timedelta(days=late))
            for p, d, t, late in raw]
    staged = _staged(spark, rows)
    days = sorted({r[-1].date() for r in rows})
    log = reduce(DataFrame.unionByName, [scd2.day_load(staged, d).withColumn("replay_day", F.lit(d)) for d in days])
    for day in random.Random(0).sample(days, min(3, len(days))) + [days[-1]]:
        upto = staged.filter(F.to_date("extracted_at") <= F.lit(day))
        assert _rows(scd2.state_from_changelog(log, day.isoformat())) == _rows(scd2.build_dimension(upto))


def test_replay_resumes_and_takes_in_late_snapshots(spark, tmp_path):
    data, out = str(tmp_path / "tables"), str(tmp_path / "out")
    rows = [_snap("p1", 0, "A"), _snap("p1", 4, "A"), _snap("p2", 2, "X"), _snap("p2", 4, "Y")]
    marks = []
    for late in ([], [_snap("p1", 2, "B", extracted=dt.datetime(2025, 1, 3, 9))]):
        spark.createDataFrame(rows + late, PROGRAM_SNAPSHOTS).write.mode("overwrite").parquet(f"{data}/program_snapshots.parquet")
        assert _rows(dimension_daily_replay(spark, data, out)) == _rows(scd2.build_dimension(_staged(spark, rows + late)))
        marks.append(dict(spark.read.parquet(f"{out}/changelog").select("replay_day", "mark").distinct().collect()))
    kept = {day for day, mark in marks[0].items() if marks[1][day] == mark}
    assert kept == {dt.date(2025, 1, 2)}


def test_as_of_lookup_and_watermark(spark):
    rows = [_snap("p1", 0, "A"), _snap("p1", 10, "B"), _snap("p2", 5, "X")]
    dim = scd2.build_dimension(_staged(spark, rows))
    on_day3 = {r["program_id"]: r["program_title"] for r in scd2.metadata_as_of(dim, "2025-01-04").collect()}
    assert on_day3 == {"p1": "A"}
    current_only = scd2.metadata_as_of(dim, "2025-01-04", current_only=True).collect()
    assert current_only == []
    assert scd2.dimension_watermark(dim).first()[0] == D0 + dt.timedelta(days=10)
    assert scd2.dimension_watermark(dim.limit(0)).first()[0] is None


def test_upsert_by_key_replaces_and_adds(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    delta = spark.createDataFrame([("b", 20), ("c", 30)], "k string, v int")
    assert sorted(tuple(r) for r in scd2.upsert_by_key(target, delta, "k").collect()) == \
        [("a", 1), ("b", 20), ("c", 30)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dimension_versions_tile_time(spark, data_root, folder):
    from pyspark.sql import Window
    from airtime.plans import inputs
    dim = scd2.build_dimension(inputs.staged_snapshots(spark, os.path.join(data_root, folder)))
    order = Window.partitionBy("program_id").orderBy("valid_from")
    checked = dim.withColumn("_next", F.lead("valid_from").over(order))
    broken = checked.filter(F.col("_next").isNotNull() & (F.date_add("valid_to", 1) != F.col("_next")))
    assert broken.count() == 0
    per_program = dim.groupBy("program_id").agg(F.count_if("is_current").alias("c"),
                                                F.count_if(F.col("valid_to") == F.lit("9999-12-31").cast("date")).alias("o"))
    assert per_program.filter((F.col("c") != 1) | (F.col("o") != 1)).count() == 0
    assert dim.select("program_sk").distinct().count() == dim.count()


def test_the_watermark_filter_gives_only_later_versions(spark):
    early = [_snap("p1", 0, "A"), _snap("p2", 5, "X")]
    late = [_snap("p1", 5, "B"), _snap("p1", 8, "C"), _snap("p3", 9, "Y"), _snap("p3", 3, "Z")]
    existing, rebuilt = (scd2.build_dimension(_staged(spark, rows)) for rows in (early, early + late))
    found = {(r["program_id"], (r["valid_from"] - D0).days) for r in scd2.incremental_delta(rebuilt, existing).collect()}
    assert found == {("p1", 8), ("p3", 9)}
    assert scd2.incremental_delta(rebuilt, existing.limit(0)).collect() == []


def test_viewing_of_a_popular_program_can_be_split_between_tasks(spark, sf_tiny):
    """Spark does so only where the dimension comes straight from storage."""
    plan = events_enriched_from_dimension(spark, sf_tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan.split("AS _version_program", 1)[1]
