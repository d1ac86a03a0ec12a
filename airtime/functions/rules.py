"""Validation rules for viewing records.

A rule is a pair of a reason code and a boolean Column that is true when the
record breaks the rule. Rules are evaluated in list order, and a record's
reasons keep that order. Callers may pass their own list to add or drop rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reason codes, in the order they are reported.
MISSING_END_TIME = "MISSING_END_TIME"
NEGATIVE_DURATION = "NEGATIVE_DURATION"
INVALID_TENANT = "INVALID_TENANT"
NO_SCHEDULE_MATCH = "NO_SCHEDULE_MATCH"
ALL_CODES = (MISSING_END_TIME, NEGATIVE_DURATION, INVALID_TENANT, NO_SCHEDULE_MATCH)

# Platforms whose viewing is accepted; compared exactly (case and spaces count).
VALID_TENANTS = ("swe", "fin", "nor")
# The only event type that must fall inside a broadcast slot.
LINEAR = "linear"

Rule = tuple[str, Column]


def missing_end_time() -> Rule:
    """MISSING_END_TIME when the end time is missing or unparseable."""
    return MISSING_END_TIME, F.col("end_time_ts").isNull()


def negative_duration() -> Rule:
    """NEGATIVE_DURATION when the session ends before it starts; zero length is valid."""
    return NEGATIVE_DURATION, F.col("end_time_ts") < F.col("start_time_ts")


def invalid_tenant(tenants: Sequence[str] = VALID_TENANTS, null_is_valid: bool = False) -> Rule:
    """INVALID_TENANT unless the tenant is exactly one of ``tenants`` (NULL fails unless allowed)."""
    t = F.col("tenant")
    bad = ~t.isin(*tenants)
    return INVALID_TENANT, (bad if null_is_valid else (t.isNull() | bad))


def no_schedule_match() -> Rule:
    """NO_SCHEDULE_MATCH for linear sessions that started in no slot of their program and tenant."""
    return NO_SCHEDULE_MATCH, (F.col("event_type") == LINEAR) & ~F.col("has_schedule_match")


def default_rules(tenants: Sequence[str] = VALID_TENANTS, null_tenant_valid: bool = False,
                  codes: Sequence[str] = ALL_CODES) -> list[Rule]:
    """The standard rules, restricted to ``codes`` and kept in standard order."""
    every = [missing_end_time(), negative_duration(),
             invalid_tenant(tenants, null_tenant_valid), no_schedule_match()]
    return [r for r in every if r[0] in codes]


def reasons_array(rules: Sequence[Rule]) -> Column:
    """Codes of the failing rules in rule order; an empty array when none fails."""
    if not rules:
        return F.array().cast("array<string>")
    flagged = [F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in rules]
    return F.array_compact(F.array(*flagged))


def breaks_any(rules: Sequence[Rule]) -> Column:
    """Whether a record breaks a rule; quicker to filter by than the list of its reasons."""
    broken = F.lit(False)
    for _, cond in rules:
        broken = broken | F.coalesce(cond, F.lit(False))
    return broken
