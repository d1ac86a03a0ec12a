"""Validation of viewing records: rules, reasons and the verdict."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.rules import Rule, default_rules, reasons_array
from airtime.operators.intervals import MATCH_BUCKET_SECONDS, flag_schedule_matches

VALIDATED_COLUMNS = [
    "event_id", "user_id", "content_id", "tenant", "event_type", "start_time", "end_time",
    "device_type", "received_at", "start_time_ts", "end_time_ts", "has_schedule_match",
    "validation_reasons", "validation_reason", "is_valid",
]


def apply_rules(flagged: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Add ``validation_reasons``, ``validation_reason`` and ``is_valid``.

    ``flagged`` holds typed records with ``has_schedule_match``. Reasons list
    the failing codes in rule order; the comma-joined text is NULL when none
    fails.
    """
    rules = default_rules() if rules is None else list(rules)
    reasons = F.col("validation_reasons")
    return (flagged.withColumn("validation_reasons", reasons_array(rules))
            .withColumns({
                "validation_reason": F.when(F.size(reasons) > 0, F.concat_ws(",", reasons)),
                "is_valid": F.size(reasons) == 0,
            }))


def validate_events(events: DataFrame, schedule: DataFrame, rules: Sequence[Rule] | None = None,
                    end_inclusive: bool = False, bucket_seconds: int = MATCH_BUCKET_SECONDS, by_time: bool = False) -> DataFrame:
    """Judge every typed viewing record, each row alone, repeats included.

    ``by_time`` brings records of about the same time together, for storing them by day.
    """
    flagged = flag_schedule_matches(events, schedule, end_inclusive, bucket_seconds, by_time)
    return apply_rules(flagged, rules).select(*VALIDATED_COLUMNS)


def valid_events(validated: DataFrame) -> DataFrame:
    """Rows with no failure reasons."""
    return validated.filter(F.col("is_valid"))


def invalid_events(validated: DataFrame) -> DataFrame:
    """The quarantine: failing rows with their reasons."""
    return validated.filter(~F.col("is_valid"))


def schedule_matched_event_ids(validated: DataFrame) -> DataFrame:
    """Distinct ids of sessions with at least one row that started inside a slot."""
    return (validated.filter(F.col("has_schedule_match"))
            .select("event_id").distinct()
            .withColumn("has_schedule_match", F.lit(True)))
