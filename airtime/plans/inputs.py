"""Typed inputs shared by the query plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airtime.operators import staging
from airtime.operators.deliveries import latest_delivery
from airtime.operators.enrichment import enrich_all_events, enriched_valid_events
from airtime.operators.validation import validate_events
from airtime.session import stored
from airtime.sources import tables


def typed_events(spark: SparkSession, data_dir: str, file_format: str = "parquet") -> DataFrame:
    return staging.typed_viewing_events(tables.read_viewing_events(spark, data_dir, file_format))


def typed_schedule(spark: SparkSession, data_dir: str, file_format: str = "parquet") -> DataFrame:
    return staging.typed_broadcast_schedule(tables.read_broadcast_schedule(spark, data_dir, file_format))


def typed_versions(spark: SparkSession, data_dir: str, file_format: str = "parquet") -> DataFrame:
    return staging.typed_program_versions(tables.read_program_metadata(spark, data_dir, file_format))


def staged_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.staged_program_snapshots(tables.read_program_snapshots(spark, data_dir))


def validated(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_events(typed_events(spark, data_dir), typed_schedule(spark, data_dir))


def current_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's latest delivery, judged."""
    current = staging.typed_viewing_events(latest_delivery(tables.read_viewing_events(spark, data_dir)))
    return validate_events(current, typed_schedule(spark, data_dir))


def stored_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated records for jobs that read them several times."""
    return stored(validated(spark, data_dir), "validated")


def enriched_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched_valid_events(validated(spark, data_dir), typed_versions(spark, data_dir))


def enriched_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_all_events(validated(spark, data_dir), typed_versions(spark, data_dir))
