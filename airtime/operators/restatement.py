"""Program metadata as it was known at the time against what is known now."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.operators.scd2 import TRACKED

# Daily runs start at this hour and know what arrived up to then.
RUN_HOUR = 3


def snapshot_history(staged: DataFrame) -> DataFrame:
    """Each program's snapshots, the latest first, with the time during which each was accepted.

    A snapshot is accepted from its first extraction until another one with
    different values arrives for the same program and day.
    """
    seen = staged.filter(F.col("snapshot_date").isNotNull()).groupBy("program_id", "snapshot_date", *TRACKED).agg(F.min("extracted_at").alias("known_from"))
    by_day = seen.groupBy("program_id", "snapshot_date").agg(F.sort_array(F.collect_list(F.struct("known_from", *TRACKED))).alias("values"))
    snapshot = F.struct("snapshot_date", F.get("values", F.lit(1))["known_from"].alias("known_until"), F.get("values", F.lit(0)).alias("first"))
    return by_day.groupBy("program_id").agg(F.sort_array(F.collect_list(snapshot), asc=False).alias("history"))


def _in_force(day: Column, known_at: Column | None) -> Column:
    """The latest accepted snapshot up to ``day``, as known at a time or by now."""
    def holds(s: Column) -> Column:
        if known_at is None:
            return (s["snapshot_date"] <= day) & s["known_until"].isNull()
        return (s["snapshot_date"] <= day) & (s["first"]["known_from"] <= known_at) & (s["known_until"].isNull() | (known_at < s["known_until"]))
    return F.get(F.filter("history", holds), F.lit(0))["first"]


def metadata_restatement(valid: DataFrame, staged: DataFrame) -> DataFrame:
    """Program days whose title, genre or duration differ between the day's own run and all snapshots.

    The version in force on a day has the values of the latest accepted
    snapshot up to it. Both versions are looked up in the program's short list
    of snapshots, so no dimension is built per day. Programs without snapshots
    are left out, and a missing version counts as all NULL.
    """
    day = F.col("event_date")
    sessions = (valid.filter(F.col("start_time_ts").isNotNull() & F.col("content_id").isNotNull())
                .groupBy(F.col("content_id").alias("program_id"), F.to_date("start_time_ts").alias("event_date")).agg(F.count("*").alias("sessions")))
    run = F.date_add(day, 1).cast("timestamp_ntz") + F.expr(f"INTERVAL {RUN_HOUR} HOURS")
    found = (sessions.join(snapshot_history(staged), "program_id")
             .select("program_id", "event_date", "sessions", _in_force(day, run).alias("loaded"), _in_force(day, None).alias("final")))
    names = {"program_title": "title", "genre": "genre", "program_duration_minutes": "duration_minutes"}
    same = F.lit(True)
    for c in names:
        same = same & F.col(f"loaded.{c}").eqNullSafe(F.col(f"final.{c}"))
    return found.filter(~same).select("program_id", "event_date", "sessions", *(F.col(f"{side}.{c}").alias(f"{side}_{n}") for side in ("loaded", "final") for c, n in names.items()))
