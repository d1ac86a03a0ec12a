"""Data-quality checks, stored-result audits and publication gates.

Checks and audits return the offending rows, so an empty result is a pass.
Gates return one row per check with the observed value, the threshold and a
verdict; producing them never raises, and ``enforce`` raises on failure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.errors import PipelineError
from airtime.functions.numbers import (from_hundredths, hundredths_of, minutes_hundredths,
                                       rate_hundredths_from_minutes)
from airtime.functions.rules import (INVALID_TENANT, MISSING_END_TIME, NEGATIVE_DURATION,
                                     NO_SCHEDULE_MATCH, VALID_TENANTS)
from airtime.functions.times import seconds_between
from airtime.operators.enrichment import VALIDITY_END_DAY, in_force
from airtime.session import stored

MAX_INVALID_RATIO = 0.05
MIN_METADATA_COMPLETENESS = 0.99
AUDIT_NAMES = {
    "missing_end_time": "TEST_1_FAIL",
    "negative_duration": "TEST_2_FAIL",
    "invalid_tenant": "TEST_3_FAIL",
    "schedule_match": "TEST_4_FAIL",
    "scd2_window": "TEST_5_FAIL",
    "viewing_duration": "TEST_6_FAIL",
    "completion_rate": "TEST_7_FAIL",
}
GATE_COLUMNS = ["check", "observed", "threshold", "passed"]


class QualityCheckFailed(PipelineError):
    """Raised by ``enforce`` when a gate check or an audit fails."""


class EmptyInput(PipelineError):
    """An input table holds no rows."""


def require_rows(**frames: DataFrame) -> None:
    """Fail before any write when an input holds no rows."""
    empty = [name for name, df in frames.items() if df.isEmpty()]
    if empty:
        raise EmptyInput("no rows in: " + ", ".join(empty))


def not_null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: NULL rows and whether there were none."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_rows"))
                                  for i, c in enumerate(columns)]))
    return (counts.select(stacked.alias("_c"))
            .select(F.lit(table).alias("table_name"), "_c.column_name", "_c.null_rows",
                    (F.col("_c.null_rows") == 0).alias("passed")))


def key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values held by two or more rows, and one row for NULL keys."""
    counted = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
    return (counted.filter(F.col("key_value").isNull() | (F.col("rows") >= 2))
            .select(F.lit(table).alias("table_name"), "key_value", "rows"))


def _flagged(code: str) -> Column:
    return F.coalesce(F.col("validation_reason").contains(code), F.lit(False))


def _expected_minutes() -> Column:
    return from_hundredths(minutes_hundredths(seconds_between("start_time_ts", "end_time_ts")))


def _expected_rate() -> Column:
    return from_hundredths(rate_hundredths_from_minutes(hundredths_of("viewing_duration_minutes"), "program_duration_minutes"))


def _differs(stored_value: str, expected: Column) -> Column:
    return F.col(stored_value).isNotNull() & ~F.coalesce(F.col(stored_value) == expected, F.lit(False))


def _outside_version(validity_end: str = VALIDITY_END_DAY) -> Column:
    inside = in_force(F.col("start_time_ts"), F.col("valid_from"), F.col("valid_to"), validity_end)
    return F.col("program_id").isNotNull() & ~F.coalesce(inside, F.lit(False))


def violates_any(tenants: Sequence[str] = VALID_TENANTS) -> Column:
    """True for an enriched record that fails one of the seven audits by its own values."""
    conditions = [
        _flagged(MISSING_END_TIME) & F.col("end_time_ts").isNotNull(),
        _flagged(NEGATIVE_DURATION) & (F.col("end_time_ts") >= F.col("start_time_ts")),
        _flagged(INVALID_TENANT) & F.col("tenant").isin(*tenants),
        _flagged(NO_SCHEDULE_MATCH) & F.col("has_schedule_match"),
        _outside_version(),
        _differs("viewing_duration_minutes", _expected_minutes()),
        _differs("completion_rate", _expected_rate()),
    ]
    return F.greatest(*(F.coalesce(c, F.lit(False)) for c in conditions))


_VALIDATION_AUDIT_COLUMNS = ["event_id", "tenant", "start_time_ts", "end_time_ts", "validation_reason"]


def audit_missing_end_time(validated: DataFrame) -> DataFrame:
    """Rows flagged as missing an end time that have one."""
    return (validated.filter(_flagged(MISSING_END_TIME) & F.col("end_time_ts").isNotNull())
            .select(F.lit(AUDIT_NAMES["missing_end_time"]).alias("test_name"), *_VALIDATION_AUDIT_COLUMNS))


def audit_negative_duration(validated: DataFrame) -> DataFrame:
    """Rows flagged negative whose end is not before their start."""
    return (validated.filter(_flagged(NEGATIVE_DURATION)
                             & (F.col("end_time_ts") >= F.col("start_time_ts")))
            .select(F.lit(AUDIT_NAMES["negative_duration"]).alias("test_name"), *_VALIDATION_AUDIT_COLUMNS))


def audit_invalid_tenant(validated: DataFrame, tenants: Sequence[str] = VALID_TENANTS) -> DataFrame:
    """Rows flagged for their tenant although it is allowed."""
    return (validated.filter(_flagged(INVALID_TENANT) & F.col("tenant").isin(*tenants))
            .select(F.lit(AUDIT_NAMES["invalid_tenant"]).alias("test_name"), *_VALIDATION_AUDIT_COLUMNS))


def audit_schedule_match(validated: DataFrame, enriched: DataFrame) -> DataFrame:
    """Rows flagged unmatched whose enriched record says they matched.

    Every validated row meets every enriched row of the same session, as an
    equi-join on ``event_id`` after both sides are filtered to the suspects.
    """
    v = validated.filter(_flagged(NO_SCHEDULE_MATCH)).select("event_id", "validation_reason")
    e = enriched.filter(F.col("has_schedule_match")).select("event_id", "has_schedule_match")
    return (v.join(e, "event_id", "inner")
            .select(F.lit(AUDIT_NAMES["schedule_match"]).alias("test_name"), "event_id",
                    "validation_reason", "has_schedule_match"))


def audit_scd2_window(enriched: DataFrame, validity_end: str = VALIDITY_END_DAY) -> DataFrame:
    """Matched rows whose start day lies outside the attached version's validity.

    ``validity_end`` says how the version's last day counts, as in the lookup that attached it.
    """
    return (enriched.filter(_outside_version(validity_end))
            .select(F.lit(AUDIT_NAMES["scd2_window"]).alias("test_name"), "event_id", "program_id",
                    "start_time_ts", "valid_from", "valid_to"))


def audit_viewing_duration(enriched: DataFrame) -> DataFrame:
    """Stored minutes that differ from a recomputation from the session times."""
    return (enriched.withColumn("expected_minutes", _expected_minutes())
            .filter(_differs("viewing_duration_minutes", F.col("expected_minutes")))
            .select(F.lit(AUDIT_NAMES["viewing_duration"]).alias("test_name"), "event_id",
                    "viewing_duration_minutes", "expected_minutes"))


def audit_completion_rate(enriched: DataFrame) -> DataFrame:
    """Stored rates that differ from a recomputation from the stored minutes."""
    return (enriched.withColumn("expected_rate", _expected_rate())
            .filter(_differs("completion_rate", F.col("expected_rate")))
            .select(F.lit(AUDIT_NAMES["completion_rate"]).alias("test_name"), "event_id",
                    "completion_rate", "expected_rate"))


def validation_audit_suite(validated: DataFrame, enriched: DataFrame, enforce: bool = False) -> DataFrame:
    """All seven audits stacked by test name and session id; with ``enforce``, any row raises.

    Both inputs are stored first, as each audit reads them.
    """
    validated, enriched = stored(validated, "audited"), stored(enriched, "audited")
    parts = [audit_missing_end_time(validated), audit_negative_duration(validated),
             audit_invalid_tenant(validated), audit_schedule_match(validated, enriched),
             audit_scd2_window(enriched), audit_viewing_duration(enriched),
             audit_completion_rate(enriched)]
    out = parts[0].select("test_name", "event_id")
    for p in parts[1:]:
        out = out.unionByName(p.select("test_name", "event_id"))
    if enforce:
        enforce_no_rows(out)
    return out


def enforce_no_rows(violations: DataFrame) -> None:
    """Raise when an audit result holds any row."""
    failing = [r[0] for r in violations.select("test_name").distinct().collect()]
    if failing:
        raise QualityCheckFailed("audits failed: " + ", ".join(sorted(failing)))


def quality_gate(validated: DataFrame, overlaps: DataFrame, dimension: DataFrame,
                 severe_threshold: float, max_invalid_ratio: float = MAX_INVALID_RATIO,
                 min_completeness: float = MIN_METADATA_COMPLETENESS) -> DataFrame:
    """Three verdicts: invalid ratio, severe overlaps and metadata completeness.

    Each check is a one-row aggregate; the three rows are stacked.
    """
    invalid = validated.agg(F.count(F.lit(1)).alias("_n"), F.count_if(~F.col("is_valid")).alias("_bad"))
    ratio = F.when(F.col("_n") > 0, F.col("_bad") / F.col("_n"))
    g1 = invalid.select(F.lit("invalid_ratio").alias("check"), ratio.cast("double").alias("observed"),
                        F.lit(float(max_invalid_ratio)).alias("threshold"),
                        F.coalesce(ratio <= F.lit(max_invalid_ratio), F.lit(False)).alias("passed"))
    severe = overlaps.agg(F.count_if("is_severe_overlap").cast("double").alias("observed"))
    g2 = severe.select(F.lit("severe_overlaps").alias("check"), "observed",
                       F.lit(float(severe_threshold)).alias("threshold"),
                       (F.col("observed") < F.lit(float(severe_threshold))).alias("passed"))
    current = dimension.filter(F.col("is_current"))
    complete = (F.col("program_title").isNotNull() & F.col("genre").isNotNull()
                & F.col("program_duration_minutes").isNotNull())
    comp = current.agg(F.count(F.lit(1)).alias("_n"), F.count_if(complete).alias("_ok"))
    share = F.when(F.col("_n") > 0, F.col("_ok") / F.col("_n"))
    g3 = comp.select(F.lit("metadata_completeness").alias("check"), share.cast("double").alias("observed"),
                     F.lit(float(min_completeness)).alias("threshold"),
                     F.coalesce(share >= F.lit(min_completeness), F.lit(False)).alias("passed"))
    return g1.unionByName(g2).unionByName(g3)


def enforce_gate(verdicts: DataFrame) -> DataFrame:
    """Raise naming the failed checks; return the verdicts when all pass."""
    rows = verdicts.collect()
    failed = [r["check"] for r in rows if not r["passed"]]
    if failed:
        raise QualityCheckFailed("quality gate failed: " + ", ".join(failed))
    return verdicts
