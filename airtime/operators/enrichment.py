"""Point-in-time enrichment with program versions, minutes and completion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.functions.numbers import (from_hundredths, minutes_hundredths,
                                       rate_hundredths_from_minutes, rate_hundredths_from_seconds)
from airtime.functions.times import seconds_between

VERSION_COLUMNS = ["program_id", "program_title", "genre", "program_duration_minutes",
                   "valid_from", "valid_to"]
EVENT_COLUMNS = ["event_id", "user_id", "content_id", "tenant", "event_type", "start_time",
                 "end_time", "device_type", "received_at", "start_time_ts", "end_time_ts",
                 "has_schedule_match"]
ENRICHED_COLUMNS = EVENT_COLUMNS + VERSION_COLUMNS + ["viewing_duration_minutes", "completion_rate"]

# How a version's last day is compared with the session start.
VALIDITY_END_DAY = "day"        # start day within [valid_from, valid_to], both inclusive
VALIDITY_END_CLOSED = "closed"  # start instant <= midnight of valid_to
VALIDITY_END_OPEN = "open"      # start instant < midnight of valid_to


def in_force(start_ts: Column, valid_from: Column, valid_to: Column, validity_end: str, day: Column | None = None) -> Column:
    """Whether a version holds at a session's start, whose ``day`` may be given."""
    day = F.to_date(start_ts) if day is None else day
    ends = {VALIDITY_END_DAY: day <= valid_to, VALIDITY_END_CLOSED: start_ts <= valid_to.cast("timestamp_ntz"), VALIDITY_END_OPEN: day < valid_to}
    return (valid_from <= day) & ends[validity_end]


def attach_program_version(events: DataFrame, versions: DataFrame,
                           validity_end: str = VALIDITY_END_DAY,
                           extra_columns: tuple[str, ...] = (), zone: str | None = None) -> DataFrame:
    """Left as-of join of sessions to every version in force at their start.

    Versions join on ``program_id = content_id``. Overlapping or repeated
    versions give one row each; no version gives NULL version columns. Adaptive
    execution broadcasts the versions where they are small; else the join
    shuffles on the program and hot programs are split. With ``zone``, starts
    are in UTC and versions hold by that zone's days. A session is compared with
    all versions of its program, so its local start and day are worked out before.
    """
    v = versions.select(F.col("program_id").alias("_version_program"),
                        *[F.col(c).alias(f"_version_{c}") for c in VERSION_COLUMNS[1:]],
                        *[F.col(c).alias(f"_version_{c}") for c in extra_columns])
    start = events["start_time_ts"] if zone is None else F.convert_timezone(F.lit("UTC"), F.lit(zone), events["start_time_ts"])
    dated = events.withColumns({"_local_start": start, "_local_day": F.to_date(start)})
    cond = ((dated["content_id"] == v["_version_program"])
            & in_force(dated["_local_start"], v["_version_valid_from"], v["_version_valid_to"],
                        validity_end, dated["_local_day"]))
    joined = dated.join(v, cond, "left").drop("_local_start", "_local_day")
    renames = {"program_id": F.col("_version_program")}
    renames.update({c: F.col(f"_version_{c}") for c in VERSION_COLUMNS[1:]})
    renames.update({c: F.col(f"_version_{c}") for c in extra_columns})
    drop = ["_version_program"] + [f"_version_{c}" for c in VERSION_COLUMNS[1:]] \
        + [f"_version_{c}" for c in extra_columns]
    return joined.withColumns(renames).drop(*drop)


def add_viewing_metrics(df: DataFrame, completion_basis: str = "rounded",
                        unknown_completion: float | None = None) -> DataFrame:
    """Add ``viewing_duration_minutes`` and ``completion_rate``.

    Minutes are the seconds from start to end over 60, two decimals, half away
    from zero, negative for a reversed session and NULL without both times.
    Completion is ``min(100, minutes / duration * 100)`` to two decimals, from
    the rounded minutes (``completion_basis='rounded'``) or the exact ones
    (``'exact'``); NULL without minutes or a positive duration, unless
    ``unknown_completion`` supplies a value for a missing duration.
    """
    seconds = seconds_between("start_time_ts", "end_time_ts")
    minutes_h = minutes_hundredths(seconds)
    duration = F.col("program_duration_minutes")
    if completion_basis == "exact":
        rate_h = rate_hundredths_from_seconds(seconds, duration)
    else:
        rate_h = rate_hundredths_from_minutes(minutes_h, duration)
    rate = from_hundredths(rate_h)
    if unknown_completion is not None:
        rate = F.when(minutes_h.isNotNull() & duration.isNull(), F.lit(float(unknown_completion))) \
            .otherwise(rate)
    return df.withColumns({"viewing_duration_minutes": from_hundredths(minutes_h),
                           "completion_rate": rate})


def enrich_events(events: DataFrame, versions: DataFrame, validity_end: str = VALIDITY_END_DAY,
                  completion_basis: str = "rounded", unknown_completion: float | None = None,
                  zone: str | None = None) -> DataFrame:
    """Version lookup followed by the two viewing metrics."""
    joined = attach_program_version(events, versions, validity_end, zone=zone)
    return add_viewing_metrics(joined, completion_basis, unknown_completion)


def enriched_valid_events(validated: DataFrame, versions: DataFrame, **options) -> DataFrame:
    """Valid sessions with their program version, minutes and completion."""
    valid = validated.filter(F.col("is_valid")).select(*EVENT_COLUMNS)
    return enrich_events(valid, versions, **options).select(*ENRICHED_COLUMNS)


def enrich_all_events(validated: DataFrame, versions: DataFrame, **options) -> DataFrame:
    """Every validated session, invalid ones too, enriched and keeping its reasons."""
    cols = EVENT_COLUMNS + ["validation_reasons", "validation_reason", "is_valid"]
    out = cols + VERSION_COLUMNS + ["viewing_duration_minutes", "completion_rate"]
    return enrich_events(validated.select(*cols), versions, **options).select(*out)
