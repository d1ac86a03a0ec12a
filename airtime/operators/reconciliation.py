"""Where the batch job and the SQL models treat the same viewing record differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.functions.numbers import minutes_hundredths
from airtime.functions.times import seconds_between
from airtime.operators.enrichment import VALIDITY_END_DAY, VALIDITY_END_OPEN, attach_program_version
from airtime.operators.staging import times_in_utc
from airtime.operators.validation import apply_rules
from airtime.options import Options

METADATA = ("program_title", "genre", "program_duration_minutes")


def judged_by_both(validated: DataFrame, models: Options) -> DataFrame:
    """Each validated record with both verdicts, both viewing times and the day on which each branch looks up its program."""
    local = validated.select("content_id", "tenant", "event_type", "has_schedule_match", "start_time_ts", "end_time_ts", F.col("is_valid").alias("in_script"),
                             F.to_date("start_time_ts").alias("event_date"), minutes_hundredths(seconds_between("start_time_ts", "end_time_ts")).alias("script_minutes"))
    judged = apply_rules(times_in_utc(local, models.source_zone), models.rules())
    models_day = F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(models.source_zone), F.col("start_time_ts")))
    return judged.select("content_id", "event_date", "in_script", F.col("is_valid").alias("in_models"), "script_minutes",
                         minutes_hundredths(seconds_between("start_time_ts", "end_time_ts")).alias("models_minutes"), models_day.alias("models_day"))


def _metadata_by_day(records: DataFrame, day: str, versions: DataFrame, validity_end: str, name: str) -> DataFrame:
    """The distinct metadata of each program on each ``day`` of ``records``."""
    days = records.select("content_id", day).distinct().withColumn("start_time_ts", F.col(day).cast("timestamp_ntz"))
    return (attach_program_version(days, versions, validity_end).filter(F.col("program_id").isNotNull())
            .groupBy("content_id", day).agg(F.sort_array(F.collect_set(F.struct(*METADATA))).alias(name)))


def branch_differences(records: DataFrame, versions: DataFrame, dimension: DataFrame) -> DataFrame:
    """Records per viewing day and difference between the branches, of those in ``judged_by_both``.

    ``only_script`` and ``only_models`` are records that one branch keeps;
    ``minutes`` and ``metadata`` concern those that both keep. Metadata is looked
    up once for each program and day, not for each record, which is exact as
    versions begin and end at midnight. In the models a version's last day is
    no longer part of it.
    """
    both = records.filter("in_script AND in_models")
    found = (records.join(_metadata_by_day(both, "event_date", versions, VALIDITY_END_DAY, "script_metadata"), ["content_id", "event_date"], "left")
             .join(_metadata_by_day(both, "models_day", dimension, VALIDITY_END_OPEN, "models_metadata"), ["content_id", "models_day"], "left"))
    kept = F.col("in_script") & F.col("in_models")
    # A missing version and one without any metadata are the same.
    nothing = F.array(F.struct(*[F.lit(None).cast(versions.schema[c].dataType).alias(c) for c in METADATA]))

    def differ(a: Column, b: Column) -> Column:
        return kept & ~a.eqNullSafe(b)

    differences = {"only_script": F.col("in_script") & ~F.col("in_models"), "only_models": F.col("in_models") & ~F.col("in_script"),
                   "minutes": differ(F.col("script_minutes"), F.col("models_minutes")),
                   "metadata": differ(F.coalesce("script_metadata", nothing), F.coalesce("models_metadata", nothing))}
    named = F.filter(F.array(*[F.when(test, F.lit(name)) for name, test in differences.items()]), lambda d: d.isNotNull())
    return found.select("event_date", F.explode(named).alias("difference")).groupBy("event_date", "difference").agg(F.count("*").alias("records"))
