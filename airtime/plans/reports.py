"""Reports over validated and enriched viewing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.operators import audience, ratings
from airtime.operators import reporting as rep
from airtime.operators.enrichment import enriched_valid_events
from airtime.operators.intervals import sessions_in_slots
from airtime.plans import inputs
from airtime.session import stored, work_dir
from airtime.sources import sinks


def validation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All, valid and invalid viewing records."""
    return rep.validation_counts(inputs.validated(spark, data_dir))


def viewing_minutes_by_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid viewing minutes per matched program, unmatched as one group."""
    return rep.viewing_minutes_by_program(inputs.enriched_valid(spark, data_dir))


def top_programs(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` programs with the most valid viewing minutes."""
    return rep.top_programs(inputs.enriched_valid(spark, data_dir), k)


def top_programs_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three programs for display."""
    return rep.top_programs_labeled(inputs.enriched_valid(spark, data_dir))


def top_programs_per_tenant(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most-watched programs by valid minutes within each tenant."""
    return rep.top_programs_per_tenant(inputs.enriched_valid(spark, data_dir), k)


def top_programs_per_day(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most-watched programs by valid minutes on each viewing day."""
    return rep.top_programs_per_day(inputs.enriched_valid(spark, data_dir), k)


def validation_summary(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the one-record run summary as JSON, with its NULL fields, and return it."""
    validated = inputs.stored_validated(spark, data_dir)
    enriched = enriched_valid_events(validated, inputs.typed_versions(spark, data_dir))
    record = rep.validation_summary(rep.validation_counts(validated), rep.top_programs(enriched, 3))
    out = output_dir or work_dir(spark, "validation_summary", source=data_dir)
    sinks.write_json_record(record, out)
    return spark.read.schema(record.schema).json(out)


def quality_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard KPI record: counts, valid share in percent, valid minus invalid."""
    return rep.quality_kpis(rep.validation_counts(inputs.validated(spark, data_dir)))


def tenants_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched valid records per tenant, largest first."""
    return rep.tenants_by_volume(inputs.enriched_valid(spark, data_dir))


def validation_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures per viewing day and reason code, with their share of the day."""
    return rep.validation_reason_breakdown(inputs.validated(spark, data_dir))


def daily_invalid_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """The invalid-record gate evaluated per viewing day."""
    return rep.daily_invalid_ratio(inputs.validated(spark, data_dir))


def viewing_by_genre_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid viewing minutes and sessions by program genre and device type."""
    return rep.viewing_by_genre_device(inputs.enriched_valid(spark, data_dir))


def program_completion_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, rated sessions, mean completion and fully watched sessions per program."""
    return rep.program_completion_profile(inputs.enriched_valid(spark, data_dir))


def user_daily_viewing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sessions and viewing minutes per viewer and day."""
    return rep.user_daily_viewing(inputs.validated(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per viewing day that arrived after that day's batch cutoff."""
    return rep.late_arrival_report(inputs.typed_events(spark, data_dir))


def approx_distinct_viewers_by_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct viewers per program (HyperLogLog++)."""
    return rep.approx_distinct_viewers_by_program(inputs.enriched_valid(spark, data_dir))


def approx_daily_viewers_by_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct viewers per tenant and day (HyperLogLog++)."""
    return rep.approx_daily_viewers_by_tenant(inputs.validated(spark, data_dir))


def approx_viewing_minutes_quantiles_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of session minutes per genre."""
    return rep.approx_viewing_minutes_quantiles_by_genre(inputs.enriched_valid(spark, data_dir))


def slot_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid linear sessions and distinct viewers per proper broadcast slot."""
    schedule = inputs.typed_schedule(spark, data_dir)
    sessions = (inputs.validated(spark, data_dir)
                .filter(F.col("is_valid") & (F.col("event_type") == "linear"))
                .select("tenant", "content_id", "start_time_ts", "user_id"))
    pairs = sessions_in_slots(sessions, schedule)
    audience = pairs.groupBy("schedule_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("user_id").alias("viewers"))
    start, end = F.col("broadcast_start_ts"), F.col("broadcast_end_ts")
    slots = schedule.filter(start.isNotNull() & end.isNotNull() & (start < end)) \
        .select("schedule_id", "tenant", "channel_id", "program_id")
    return (slots.join(audience, "schedule_id", "left")
            .select("schedule_id", "tenant", "channel_id", "program_id",
                    F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
                    F.coalesce("viewers", F.lit(0)).cast("bigint").alias("viewers")))


def daily_program_viewing(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Daily viewing facts per program, stored partitioned by viewing day."""
    from airtime.session import stored, work_dir
    from airtime.sources import sinks
    out = output_dir or work_dir(spark, "daily_program_viewing", source=data_dir)
    facts = rep.daily_program_viewing(inputs.enriched_valid(spark, data_dir))
    sinks.write_parquet(facts, out, ["event_date"])
    stored = spark.read.schema(facts.schema).parquet(out)
    return stored.select(*facts.columns)


def weekly_viewer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many viewers of each starting week come back in the weeks after."""
    return rep.weekly_viewer_retention(inputs.validated(spark, data_dir).filter(F.col("is_valid")))


def peak_concurrent_viewing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most valid sessions at one moment per tenant and day; each session counts by its latest delivery."""
    return audience.peak_concurrent_sessions(inputs.current_validated(spark, data_dir).filter("is_valid"))


def timeshift_viewing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch-up and start-over viewing by days since the latest airing."""
    return audience.timeshift_viewing(inputs.validated(spark, data_dir).filter("is_valid"), inputs.typed_schedule(spark, data_dir))


def _audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each viewer's programs with valid viewing, stored because several steps read them."""
    valid = inputs.validated(spark, data_dir).filter("is_valid")
    return stored(valid.select("user_id", "content_id").distinct(), "audiences")


def program_co_viewing(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each program the ten others with the most similar audiences."""
    return audience.program_co_viewing(_audiences(spark, data_dir))


def viewer_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each viewer up to ten unwatched programs that the audiences of theirs also watch."""
    watched = _audiences(spark, data_dir)
    return audience.viewer_recommendations(watched, audience.program_co_viewing(watched))


def audience_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which program viewers turn to within half an hour of each program."""
    return audience.audience_flow(inputs.current_validated(spark, data_dir).filter("is_valid"))


def airing_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average audience, viewers and audience share of every airing."""
    sessions = stored(inputs.current_validated(spark, data_dir).filter("is_valid AND event_type = 'linear' AND start_time_ts < end_time_ts")
                      .select("tenant", "content_id", "user_id", "start_time_ts", "end_time_ts"), "linear_sessions")
    return ratings.airing_ratings(sessions, inputs.typed_schedule(spark, data_dir))
