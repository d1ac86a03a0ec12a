"""Broadcast schedule jobs: overlaps, conflict groups and channel health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.functions.numbers import from_hundredths, hundredths_of
from airtime.operators import intervals
from airtime.plans import inputs
from airtime.session import work_dir
from airtime.sources import sinks


def schedule_overlap_report(spark: SparkSession, data_dir: str,
                            severe_minutes: float = intervals.SEVERE_OVERLAP_MINUTES,
                            output_dir: str | None = None) -> DataFrame:
    """Colliding slot pairs per tenant and channel, written as the overlaps table."""
    out = output_dir or work_dir(spark, "schedule_overlaps", source=data_dir)
    pairs = intervals.schedule_overlap_pairs(inputs.typed_schedule(spark, data_dir), severe_minutes)
    sinks.write_parquet(pairs, out)
    return spark.read.parquet(out).orderBy(
        "tenant", "channel_id", F.desc("overlap_minutes"), "schedule_id_1", "schedule_id_2")


def overlap_conflict_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chains of mutually colliding slots per tenant and channel."""
    return intervals.overlap_conflict_groups(inputs.typed_schedule(spark, data_dir))


def channel_overlap_summary(spark: SparkSession, data_dir: str,
                            severe_minutes: float = intervals.SEVERE_OVERLAP_MINUTES) -> DataFrame:
    """Per channel: slots, overlapping and severe pairs, total and longest overlap."""
    schedule = inputs.typed_schedule(spark, data_dir)
    chan = ["tenant", "channel_id"]
    slots = schedule.groupBy(*chan).agg(F.count(F.lit(1)).alias("slots"))
    pairs = (intervals.schedule_overlap_pairs(schedule, severe_minutes).groupBy(*chan)
             .agg(F.count(F.lit(1)).alias("overlapping_pairs"),
                  F.count_if("is_severe_overlap").alias("severe_pairs"),
                  F.sum(hundredths_of("overlap_minutes")).alias("_total_h"),
                  F.max("overlap_minutes").alias("max_overlap_minutes")))
    on = [slots[c].eqNullSafe(pairs[c]) for c in chan]
    return slots.join(pairs, on, "left").select(
        slots["tenant"], slots["channel_id"], "slots",
        F.coalesce("overlapping_pairs", F.lit(0)).cast("bigint").alias("overlapping_pairs"),
        F.coalesce("severe_pairs", F.lit(0)).cast("bigint").alias("severe_pairs"),
        F.coalesce(from_hundredths("_total_h"), F.lit(0.0)).alias("total_overlap_minutes"),
        "max_overlap_minutes")


def program_on_air_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged, disjoint on-air time ranges per tenant and program.

    This is the index that schedule matching looks session starts up in:
    overlapping slots of a program merge, touching ones stay apart.
    """
    return intervals.slot_coverage(inputs.typed_schedule(spark, data_dir))


def channel_daily_airtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes on air, scheduled and double-booked per channel and day."""
    return intervals.channel_daily_airtime(inputs.typed_schedule(spark, data_dir))
