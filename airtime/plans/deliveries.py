"""Jobs over repeated and re-delivered viewing records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.operators import deliveries as dl
from airtime.operators.integrity import program_version_integrity as integrity
from airtime.plans import inputs
from airtime.session import stored, work_dir
from airtime.sources import tables
from airtime.sources.load_store import KeyedStore


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions delivered more than once: copies, distinct payloads and arrival span."""
    return dl.duplicate_event_report(tables.read_viewing_events(spark, data_dir))


def merge_deliveries(spark: SparkSession, deliveries: DataFrame, store: str) -> DataFrame:
    """Merge ``deliveries`` into the current records in ``store`` and return them all, one per session.

    Only buckets of session ids that the deliveries touch are read and written
    again. They become current all at once, so a stopped run changes nothing.
    Merging the same deliveries again leaves the same records.
    """
    current = KeyedStore(spark, store, tables.VIEWING_EVENTS, "event_id")
    current.merge(deliveries, dl.upsert_latest)
    return current.rows()


def event_redelivery_merge(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge the deliveries in ``data_dir`` into the stored current-record table, one row per session."""
    return merge_deliveries(spark, tables.read_viewing_events(spark, data_dir),
                            output_dir or work_dir(spark, "current_sessions", source=data_dir))


def clear_quarantine(judged: DataFrame, current: DataFrame, quarantine: KeyedStore) -> DataFrame:
    """Remove sessions from the quarantine whose latest delivery is valid, and report every quarantined session.

    ``judged`` has all deliveries with their verdicts, ``current`` the latest of
    each session. A new quarantine is filled with all invalid deliveries first.
    Later runs add those of sessions that are still open. Only buckets of
    sessions whose rows change are written, so without new deliveries none are.
    """
    invalid = judged.filter(~F.col("is_valid")).select(quarantine.columns)
    if quarantine.version is None:
        quarantine.replace(list(range(quarantine.buckets)), invalid)
    found = invalid.groupBy("event_id").agg(F.count("*").alias("quarantined_rows"), F.min("received_at").alias("first_received_at"))
    latest = current.select("event_id", F.col("is_valid").alias("recovered"), F.col("validation_reason").alias("open_reason"))
    report = stored(found.join(latest, "event_id"), "quarantined_sessions")
    still_open = invalid.join(report.filter(~F.col("recovered")), "event_id", "left_semi")
    changed = quarantine.differing(still_open)
    if changed:
        quarantine.replace(changed, still_open.filter(quarantine.bucket().isin(changed)))
    return report


def quarantine_recovery(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clear the stored quarantine of recovered sessions and tell which are still open and why."""
    judged = inputs.stored_validated(spark, data_dir)
    quarantine = KeyedStore(spark, output_dir or work_dir(spark, "quarantine", source=data_dir), judged.schema, "event_id")
    return clear_quarantine(judged, dl.latest_delivery(judged, ["validation_reason", "is_valid"]), quarantine)


def program_version_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Programs whose supplied versions overlap, leave gaps, lack one open version or have bad bounds."""
    return integrity(inputs.typed_versions(spark, data_dir))
