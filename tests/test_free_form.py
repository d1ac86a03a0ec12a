"""The models-branch fact table and the dashboard numbers on the hand-made sample."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airtime.operators import reporting
from airtime.plans import catalog, daily
from airtime.sources.tables import PROGRAM_SNAPSHOTS
from tests import sample


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("sample-tables"))
    snaps = spark.createDataFrame(
        [(p, t, g, d, f, dt.datetime(2025, 1, 1)) for p, t, g, d, _, f, _ in sample.VERSIONS], PROGRAM_SNAPSHOTS)
    sample.write_tables(spark, folder, snapshots=snaps)
    return folder


def test_models_fact_table(spark, tables):
    fact = daily.models_fact_build(spark, tables)
    rows = {r["event_id"]: r for r in fact.collect()}
    assert sorted(rows) == ["evt_001", "evt_002", "evt_003", "evt_004", "evt_007"]
    assert rows["evt_001"]["start_time_ts"] == dt.datetime(2025, 1, 15, 18, 0)
    assert rows["evt_007"]["completion_rate"] == 25.0
    assert rows["evt_002"]["completion_rate"] == 66.67
    top = [tuple(r) for r in reporting.top_programs(fact).collect()]
    assert top == [(1, "prog_001", 95.0), (2, "prog_002", 30.0), (3, "prog_004", 30.0)]


def test_dashboard_numbers_agree_with_the_reports(spark, tables):
    rows = catalog.QUERIES["dashboard_datasets"](spark, tables).collect()
    kpi = {r["label"]: r["value"] for r in rows if r["dataset"] == "kpi"}
    assert kpi == {"total_events": 8.0, "valid_events": 4.0, "invalid_events": 4.0, "valid_share_percent": 50.0,
                   "valid_minus_invalid": 0.0}
    top = [(r["rank"], r["label"], r["value"]) for r in rows if r["dataset"] == "top_programs"]
    assert sorted(top) == [(1, "prog_001", 95.0), (2, "prog_002", 30.0), (3, "prog_003", 15.0)]
    tenants = {r["label"]: r["value"] for r in rows if r["dataset"] == "events_by_tenant"}
    assert tenants == {"swe": 2.0, "fin": 1.0, "nor": 1.0}
