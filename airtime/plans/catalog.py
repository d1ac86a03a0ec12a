"""Every named query of the engine, each a function of (session, data folder)."""

from __future__ import annotations

from airtime.plans import daily, deliveries, dimension, events, loads, reports, schedule

QUERIES = {
    "typed_viewing_events": events.typed_viewing_events,
    "typed_broadcast_schedule": events.typed_broadcast_schedule,
    "typed_program_versions": events.typed_program_versions,
    "bounded_program_versions": events.bounded_program_versions,
    "staged_viewing_events_utc": events.staged_viewing_events_utc,
    "staged_broadcast_schedule_utc": events.staged_broadcast_schedule_utc,
    "staged_program_snapshots": events.staged_program_snapshots,
    "validated_events": events.validated_events,
    "current_validated_events": events.current_validated_events,
    "schedule_matched_event_ids": events.schedule_matched_event_ids,
    "enriched_valid_events": events.enriched_valid_events,
    "enrich_all_events": events.enrich_all_events,
    "validation_counts": reports.validation_counts,
    "viewing_minutes_by_program": reports.viewing_minutes_by_program,
    "top_programs": reports.top_programs,
    "top_programs_labeled": reports.top_programs_labeled,
    "top_programs_per_tenant": reports.top_programs_per_tenant,
    "top_programs_per_day": reports.top_programs_per_day,
    "validation_summary": reports.validation_summary,
    "quality_kpis": reports.quality_kpis,
    "tenants_by_volume": reports.tenants_by_volume,
    "validation_reason_breakdown": reports.validation_reason_breakdown,
    "daily_invalid_ratio": reports.daily_invalid_ratio,
    "viewing_by_genre_device": reports.viewing_by_genre_device,
    "program_completion_profile": reports.program_completion_profile,
    "user_daily_viewing": reports.user_daily_viewing,
    "weekly_viewer_retention": reports.weekly_viewer_retention,
    "peak_concurrent_viewing": reports.peak_concurrent_viewing,
    "timeshift_viewing": reports.timeshift_viewing,
    "program_co_viewing": reports.program_co_viewing,
    "viewer_recommendations": reports.viewer_recommendations,
    "audience_flow": reports.audience_flow,
    "airing_ratings": reports.airing_ratings,
    "late_arrival_report": reports.late_arrival_report,
    "approx_distinct_viewers_by_program": reports.approx_distinct_viewers_by_program,
    "approx_daily_viewers_by_tenant": reports.approx_daily_viewers_by_tenant,
    "approx_viewing_minutes_quantiles_by_genre": reports.approx_viewing_minutes_quantiles_by_genre,
    "slot_audience": reports.slot_audience,
    "daily_program_viewing": reports.daily_program_viewing,
    "scd2_row_hash": dimension.scd2_row_hash,
    "snapshot_conflicts": dimension.snapshot_conflicts,
    "scd2_change_points": dimension.scd2_change_points,
    "program_dimension_build": dimension.program_dimension_build,
    "current_program_metadata": dimension.current_program_metadata,
    "program_metadata_as_of": dimension.program_metadata_as_of,
    "dimension_watermark": dimension.dimension_watermark,
    "scd2_incremental_delta": dimension.scd2_incremental_delta,
    "program_dimension_incremental_load": dimension.program_dimension_incremental_load,
    "dimension_daily_replay": dimension.dimension_daily_replay,
    "metadata_restatement": dimension.metadata_restatement,
    "events_enriched_from_dimension": dimension.events_enriched_from_dimension,
    "schedule_overlap_report": schedule.schedule_overlap_report,
    "overlap_conflict_groups": schedule.overlap_conflict_groups,
    "channel_overlap_summary": schedule.channel_overlap_summary,
    "program_on_air_ranges": schedule.program_on_air_ranges,
    "channel_daily_airtime": schedule.channel_daily_airtime,
    "duplicate_event_report": deliveries.duplicate_event_report,
    "event_redelivery_merge": deliveries.event_redelivery_merge,
    "quarantine_recovery": deliveries.quarantine_recovery,
    "program_version_integrity": deliveries.program_version_integrity,
    "daily_event_processing": daily.daily_event_processing,
    "incremental_event_load": loads.incremental_event_load,
    "csv_daily_run": daily.csv_daily_run,
    "rerun_event_date_partition": daily.rerun_event_date_partition,
    "human_readable_csv_export": daily.human_readable_csv_export,
    "summary_json_readback": daily.summary_json_readback,
    "check_not_null": daily.check_not_null,
    "check_primary_key": daily.check_primary_key,
    "data_quality_gate": daily.data_quality_gate,
    "daily_quality_run": daily.daily_quality_run,
    "dashboard_datasets": daily.dashboard_datasets,
    "models_fact_build": daily.models_fact_build,
    "models_top_programs": daily.models_top_programs,
    "branch_reconciliation": daily.branch_reconciliation,
}
