"""Typing and staging of the raw tables.

``typed_*`` add parsed columns next to the raw text (the batch job keeps the
raw strings for the quarantine). ``staged_*`` prepare the same tables for the
SQL-models branch, which reads wall-clock times in a named zone and works in
UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.numbers import parse_whole_number
from airtime.functions.times import local_to_utc, parse_date, parse_wallclock

DEFAULT_SOURCE_ZONE = "Europe/Vilnius"
# Default bounds of the optional plausibility filter on version validity.
DEFAULT_VALIDITY_LO = "1900-01-01"
DEFAULT_VALIDITY_HI = "2100-01-01"


def typed_viewing_events(events: DataFrame) -> DataFrame:
    """Add ``start_time_ts`` and ``end_time_ts``; raw columns stay unchanged."""
    return events.withColumns({
        "start_time_ts": parse_wallclock("start_time"),
        "end_time_ts": parse_wallclock("end_time"),
    })


def typed_broadcast_schedule(schedule: DataFrame) -> DataFrame:
    """Add ``broadcast_start_ts`` and ``broadcast_end_ts``; reversed slots stay."""
    return schedule.withColumns({
        "broadcast_start_ts": parse_wallclock("broadcast_start"),
        "broadcast_end_ts": parse_wallclock("broadcast_end"),
    })


def typed_program_versions(versions: DataFrame) -> DataFrame:
    """Rename to the documented names and type duration and validity dates."""
    return versions.select(
        "program_id",
        F.col("title").alias("program_title"),
        "genre",
        parse_whole_number("duration_minutes").alias("program_duration_minutes"),
        "production_year",
        parse_date("valid_from").alias("valid_from"),
        parse_date("valid_to").alias("valid_to"),
    )


def bounded_program_versions(versions: DataFrame, lo: str = DEFAULT_VALIDITY_LO,
                             hi: str = DEFAULT_VALIDITY_HI) -> DataFrame:
    """Keep typed versions whose two bounds both lie in ``[lo, hi]``.

    A NULL bound drops the row. With the defaults open versions (ending
    9999-12-31) are dropped too; callers opt into this filter explicitly.
    """
    lo_d, hi_d = F.lit(lo).cast("date"), F.lit(hi).cast("date")
    return versions.filter(F.col("valid_from").between(lo_d, hi_d)
                           & F.col("valid_to").between(lo_d, hi_d))


def staged_program_snapshots(snapshots: DataFrame) -> DataFrame:
    """Type the duration and snapshot date; keep the arrival stamp."""
    return snapshots.select(
        "program_id", "program_title", "genre",
        parse_whole_number("program_duration_minutes").alias("program_duration_minutes"),
        parse_date("snapshot_date").alias("snapshot_date"),
        "extracted_at",
    )


def times_in_utc(typed: DataFrame, zone: str) -> DataFrame:
    """Typed records or slots whose parsed times were local to ``zone``, with those times in UTC."""
    return typed.withColumns({c: local_to_utc(F.col(c), zone) for c in typed.columns if c.endswith("_ts")})


def staged_viewing_events_utc(events: DataFrame, zone: str = DEFAULT_SOURCE_ZONE) -> DataFrame:
    """Viewing records with times read in ``zone`` and given in UTC."""
    return events.select(
        "event_id", "user_id", "content_id", "tenant", "event_type", "device_type",
        local_to_utc(parse_wallclock("start_time"), zone).alias("start_time_utc"),
        local_to_utc(parse_wallclock("end_time"), zone).alias("end_time_utc"),
    )


def staged_broadcast_schedule_utc(schedule: DataFrame, zone: str = DEFAULT_SOURCE_ZONE) -> DataFrame:
    """Broadcast slots with times read in ``zone`` and given in UTC."""
    return schedule.select(
        "schedule_id", "tenant", "channel_id", "program_id",
        local_to_utc(parse_wallclock("broadcast_start"), zone).alias("broadcast_start_utc"),
        local_to_utc(parse_wallclock("broadcast_end"), zone).alias("broadcast_end_utc"),
    )
