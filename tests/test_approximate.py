"""Approximate aggregates stay within their error bounds against exact answers."""

import math

from pyspark.sql import functions as F

from airtime.operators import reporting
from airtime.operators.enrichment import add_viewing_metrics
from airtime.operators.staging import typed_viewing_events
from tests.oracle import sql_text


def _enriched_valid_cte():
    body = sql_text("enriched_valid_events").split("\n", 1)[1]
    return body[:body.rindex("\nSELECT")]


def _check_counts(approx, exact):
    assert set(approx) == set(exact)
    errors = [abs(approx[k] - n) for k, n in exact.items()]
    tight = sum(1 for k, n in exact.items() if abs(approx[k] - n) <= 0.05 * n + 2)
    assert tight >= 0.95 * len(exact)
    assert all(abs(approx[k] - n) <= 0.15 * n + 2 for k, n in exact.items()), max(errors)


def test_minutes_quantiles_parse_each_time_once_to_drop_open_sessions(spark):
    text = F.col("id").cast("string")
    records = typed_viewing_events(spark.range(1).select(text.alias("start_time"), text.alias("end_time"), text.alias("genre"), F.lit(30).alias("program_duration_minutes")))
    plan = reporting.approx_viewing_minutes_quantiles_by_genre(add_viewing_metrics(records))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.split("Filter ", 1)[1].count("RLIKE") == 2
