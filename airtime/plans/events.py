"""Typing, validation and enrichment of viewing records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airtime.operators import staging
from airtime.operators import validation as val
from airtime.plans import inputs
from airtime.sources import tables


def typed_viewing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw viewing records with parsed start and end times."""
    return inputs.typed_events(spark, data_dir)


def typed_broadcast_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw broadcast slots with parsed start and end times."""
    return inputs.typed_schedule(spark, data_dir)


def typed_program_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Program versions under documented names with typed duration and dates."""
    return inputs.typed_versions(spark, data_dir)


def bounded_program_versions(spark: SparkSession, data_dir: str,
                             lo: str = staging.DEFAULT_VALIDITY_LO,
                             hi: str = staging.DEFAULT_VALIDITY_HI) -> DataFrame:
    """Typed versions whose validity bounds both lie in ``[lo, hi]``."""
    return staging.bounded_program_versions(inputs.typed_versions(spark, data_dir), lo, hi)


def staged_viewing_events_utc(spark: SparkSession, data_dir: str,
                              zone: str = staging.DEFAULT_SOURCE_ZONE) -> DataFrame:
    """Viewing records with times read in ``zone`` and converted to UTC."""
    return staging.staged_viewing_events_utc(tables.read_viewing_events(spark, data_dir), zone)


def staged_broadcast_schedule_utc(spark: SparkSession, data_dir: str,
                                  zone: str = staging.DEFAULT_SOURCE_ZONE) -> DataFrame:
    """Broadcast slots with times read in ``zone`` and converted to UTC."""
    return staging.staged_broadcast_schedule_utc(tables.read_broadcast_schedule(spark, data_dir), zone)


def staged_program_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Program snapshots with typed duration and snapshot date."""
    return inputs.staged_snapshots(spark, data_dir)


def validated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every viewing record with its match flag, ordered reasons and verdict."""
    return inputs.validated(spark, data_dir)


def current_validated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest delivery of every viewing session with its reasons and verdict."""
    return inputs.current_validated(spark, data_dir)


def schedule_matched_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that started inside a slot of their program and tenant."""
    return val.schedule_matched_event_ids(inputs.validated(spark, data_dir))


def enriched_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid viewing with the program version in force, minutes and completion."""
    return inputs.enriched_valid(spark, data_dir)


def enrich_all_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every viewing record enriched, keeping its reasons: the fact source."""
    return inputs.enriched_all(spark, data_dir)
