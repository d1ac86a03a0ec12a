"""The daily batch: validate, quarantine, enrich, summarize, gate and publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airtime.functions.rules import breaks_any
from airtime.operators import enrichment, quality, reconciliation, reporting, scd2, staging
from airtime.options import DEFAULT, MODELS, Options
from airtime.operators.intervals import SEVERE_OVERLAP_MINUTES, flag_schedule_matches, schedule_overlap_pairs
from airtime.operators.validation import VALIDATED_COLUMNS, validate_events
from airtime.plans import inputs
from airtime.plans.dimension import load_snapshots
from airtime.session import stored, work_dir
from airtime.sources import sinks, summary_json, tables

# Severe overlaps tolerated by the gate when the caller gives no limit: none.
DEFAULT_SEVERE_OVERLAP_LIMIT = 1.0
CSV_COLUMNS = ["event_id", "user_id", "content_id", "tenant", "event_type", "start_time", "end_time",
               "device_type", "received_at", "start_time_ts", "end_time_ts", "has_schedule_match",
               "reasons", "validation_reason", "is_valid"]


def _out(spark: SparkSession, data_dir: str, output_dir: str | None, name: str) -> str:
    return output_dir or work_dir(spark, name, source=data_dir)


def load_inputs(spark: SparkSession, data_dir: str, options: Options = DEFAULT) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Typed viewing records, slots and versions; fails when any holds no rows.

    Versions are checked after the optional bounds filter, since that filter
    can empty them.
    """
    events = inputs.typed_events(spark, data_dir, options.file_format)
    schedule = inputs.typed_schedule(spark, data_dir, options.file_format)
    versions = inputs.typed_versions(spark, data_dir, options.file_format)
    if options.source_zone is not None:
        events, schedule = (staging.times_in_utc(df, options.source_zone) for df in (events, schedule))
    if options.validity_bounds is not None:
        versions = staging.bounded_program_versions(versions, *options.validity_bounds)
    quality.require_rows(viewing_events=events, broadcast_schedule=schedule, program_metadata=versions)
    return events, schedule, versions


def run_event_processing(spark: SparkSession, data_dir: str, out: str, write_csv: bool = False,
                         options: Options = DEFAULT) -> dict[str, str]:
    """Validate, quarantine, enrich and summarize one day's inputs into ``out``.

    Fails before writing when an input is missing, lacks a column or has no
    rows. The validated rows are written once, valid and quarantined ones in
    folders of their own; enrichment then reads the valid ones, so a lost
    executor recomputes from files, not from the raw inputs. Every output is
    overwritten and, but for the summary, partitioned by event date. Viewers
    whose data was erased from ``out`` are left out.
    """
    events, schedule, versions = load_inputs(spark, data_dir, options)
    events = without_erased(events, out)
    paths = {k: f"{out}/{k}" for k in ("validated", "enriched", "summary", "validated_csv")}
    paths |= {k: f"{out}/validated/verdict={k}" for k in ("valid", "invalid")}

    judged = validate_events(events, schedule, options.rules(), options.slot_end_inclusive, by_time=True)
    sinks.write_parquet(judged.withColumns({"verdict": F.when(F.col("is_valid"), "valid").otherwise("invalid"), "event_date": F.to_date("start_time_ts")}),
                        paths["validated"], ["verdict", "event_date"], gathered=True)
    validated = read_validated(spark, paths["validated"])
    valid = validated.filter(F.col("verdict") == "valid")
    enriched = enrichment.enriched_valid_events(
        valid, versions, validity_end=options.validity_end, completion_basis=options.completion_basis,
        unknown_completion=options.unknown_completion, zone=options.source_zone).withColumn("event_date", F.to_date("start_time_ts"))
    # The files of validated records hold a day each, so a task has few days.
    sinks.write_parquet(enriched, paths["enriched"], ["event_date"], gathered=True)
    stored = read_enriched(spark, paths["enriched"])

    counts = reporting.validation_counts(validated)
    summary = reporting.validation_summary(counts, reporting.top_programs(stored, 3))
    sinks.write_json_record(summary, paths["summary"])
    if write_csv:
        export = validated.withColumnRenamed("validation_reasons", "reasons")
        sinks.write_csv_copy(export.select(*CSV_COLUMNS), paths["validated_csv"])
    return paths


ENRICHED_STORED = T.StructType(
    [T.StructField(c, t) for c, t in (
        ("event_id", T.StringType()), ("user_id", T.StringType()), ("content_id", T.StringType()),
        ("tenant", T.StringType()), ("event_type", T.StringType()), ("start_time", T.StringType()),
        ("end_time", T.StringType()), ("device_type", T.StringType()),
        ("received_at", T.TimestampNTZType()), ("start_time_ts", T.TimestampNTZType()),
        ("end_time_ts", T.TimestampNTZType()), ("has_schedule_match", T.BooleanType()),
        ("program_id", T.StringType()), ("program_title", T.StringType()), ("genre", T.StringType()),
        ("program_duration_minutes", T.IntegerType()), ("valid_from", T.DateType()),
        ("valid_to", T.DateType()), ("viewing_duration_minutes", T.DoubleType()),
        ("completion_rate", T.DoubleType()), ("event_date", T.DateType()))])


VALIDATED_STORED = T.StructType([f for f in ENRICHED_STORED if f.name in VALIDATED_COLUMNS] + [
    T.StructField("validation_reasons", T.ArrayType(T.StringType())), T.StructField("validation_reason", T.StringType()),
    T.StructField("is_valid", T.BooleanType()), T.StructField("verdict", T.StringType()), T.StructField("event_date", T.DateType())])
ERASED_VIEWERS = T.StructType([T.StructField("user_id", T.StringType())])


def erased_viewers(spark: SparkSession, out: str) -> DataFrame:
    """The viewers whose data must not be in the outputs in ``out``."""
    return sinks.read_store(spark, f"{out}/erased_viewers", ERASED_VIEWERS)


def without_erased(events: DataFrame, out: str) -> DataFrame:
    """``events`` less those of viewers who were erased from ``out``."""
    erased = erased_viewers(events.sparkSession, out)
    return events if erased.isEmpty() else events.join(erased, "user_id", "left_anti").select(events.columns)


def read_validated(spark: SparkSession, path: str) -> DataFrame:
    """The stored validated records, kept in folders by ``verdict``, ``valid`` or ``invalid``, and event date."""
    return spark.read.schema(VALIDATED_STORED).parquet(path)


def read_enriched(spark: SparkSession, path: str) -> DataFrame:
    """The stored enriched set with its event-date partition column."""
    return spark.read.schema(ENRICHED_STORED).parquet(path)


def daily_event_processing(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                           write_csv: bool = True) -> DataFrame:
    """Run the daily event processing and return the written enriched valid events."""
    paths = run_event_processing(spark, data_dir, _out(spark, data_dir, output_dir, "daily_event_processing"),
                                 write_csv)
    return read_enriched(spark, paths["enriched"]).drop("event_date")


def csv_daily_run(spark: SparkSession, delivery: str, output_dir: str | None = None) -> DataFrame:
    """Run the daily event processing on a delivery of headed CSV files and return the enriched valid events.

    ``delivery`` holds ``viewing_events.csv``, ``broadcast_schedule.csv`` and
    ``program_metadata.csv``, which have no arrival stamps.
    """
    out = _out(spark, delivery, output_dir, "csv_daily_run")
    paths = run_event_processing(spark, delivery, out, options=DEFAULT.with_(file_format="csv"))
    return read_enriched(spark, paths["enriched"]).drop("event_date", "received_at")


def rerun_event_date_partition(spark: SparkSession, data_dir: str, day: str | None = None,
                               output_dir: str | None = None) -> DataFrame:
    """Recompute and replace one event-date partition of the enriched output.

    Only the folder of ``day`` is rewritten, also when no valid record is left
    for it; the others stay as they are. Without a stored output the full run is made
    first. By default the latest event date is rerun.
    """
    out = _out(spark, data_dir, output_dir, "daily_event_processing")
    target = f"{out}/enriched"
    try:
        read_enriched(spark, target).limit(1).collect()
    except Exception as missing:
        if "PATH_NOT_FOUND" not in str(missing) and "does not exist" not in str(missing):
            raise
        run_event_processing(spark, data_dir, out)
    if day is None:
        day = inputs.typed_events(spark, data_dir).agg(F.max(F.to_date("start_time_ts"))).first()[0]
    day_col = F.lit(day).cast("date")
    # Each record is judged alone, so only records whose start text holds the
    # day need parsing, matching and enrichment; the exact date test follows.
    events = (tables.read_viewing_events(spark, data_dir)
              .filter(F.col("start_time").contains(str(day)[:10])))
    validated = validate_events(staging.typed_viewing_events(without_erased(events, out)), inputs.typed_schedule(spark, data_dir))
    fresh = (enrichment.enriched_valid_events(validated.filter(F.to_date("start_time_ts") == day_col),
                                              inputs.typed_versions(spark, data_dir)))
    sinks.write_parquet(fresh, f"{target}/event_date={str(day)[:10]}")
    return read_enriched(spark, target).filter(F.col("event_date") == day_col)


def human_readable_csv_export(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write validated records as headed CSV (reasons joined by commas) and read it back."""
    out = _out(spark, data_dir, output_dir, "validated_csv")
    export = inputs.validated(spark, data_dir).withColumnRenamed("validation_reasons", "reasons")
    sinks.write_csv_copy(export.select(*CSV_COLUMNS), out)
    return sinks.read_csv_copy(spark, out, CSV_COLUMNS)


def summary_json_readback(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the daily processing and read its written summary back as one record."""
    out = _out(spark, data_dir, output_dir, "daily_event_processing")
    paths = run_event_processing(spark, data_dir, out)
    return summary_json.read_summary(spark, paths["summary"])


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Not-null tests on session, program and slot ids in their raw tables."""
    parts = [
        quality.not_null_counts(tables.read_viewing_events(spark, data_dir), "viewing_events", ["event_id"]),
        quality.not_null_counts(tables.read_program_snapshots(spark, data_dir), "program_snapshots",
                                ["program_id"]),
        quality.not_null_counts(tables.read_broadcast_schedule(spark, data_dir), "broadcast_schedule",
                                ["schedule_id"]),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated or NULL keys in raw sessions, raw slots, valid and enriched sessions."""
    validated = inputs.stored_validated(spark, data_dir)
    enriched = enrichment.enriched_valid_events(validated, inputs.typed_versions(spark, data_dir))
    parts = [
        quality.key_violations(tables.read_viewing_events(spark, data_dir), "viewing_events", "event_id"),
        quality.key_violations(tables.read_broadcast_schedule(spark, data_dir), "broadcast_schedule",
                               "schedule_id"),
        quality.key_violations(validated.filter(F.col("is_valid")), "validated_events", "event_id"),
        quality.key_violations(enriched, "enriched_valid_events", "event_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def data_quality_gate(spark: SparkSession, data_dir: str,
                      severe_threshold: float = DEFAULT_SEVERE_OVERLAP_LIMIT) -> DataFrame:
    """The three publication verdicts over freshly computed inputs."""
    validated = inputs.validated(spark, data_dir)
    overlaps = schedule_overlap_pairs(inputs.typed_schedule(spark, data_dir), SEVERE_OVERLAP_MINUTES)
    dim = scd2.build_dimension(inputs.staged_snapshots(spark, data_dir))
    return quality.quality_gate(validated, overlaps, dim, severe_threshold)


def daily_quality_run(spark: SparkSession, data_dir: str,
                      severe_threshold: float = DEFAULT_SEVERE_OVERLAP_LIMIT,
                      output_dir: str | None = None, enforce: bool = False) -> DataFrame:
    """The whole day as one job: processing, overlaps, dimension load, then the gate.

    Only snapshots that the stored dimension does not know yet are loaded into
    it, which equals a full build. Outputs are written before the gate reads
    them back; a failing gate is reported after the writes (and raised when
    ``enforce``). Rerunning the day gives the same outputs and verdicts.
    """
    out = _out(spark, data_dir, output_dir, "daily_quality_run")
    paths = run_event_processing(spark, data_dir, f"{out}/events", write_csv=True)
    overlaps = schedule_overlap_pairs(inputs.typed_schedule(spark, data_dir), SEVERE_OVERLAP_MINUTES)
    sinks.write_parquet(overlaps, f"{out}/schedule_overlaps")
    dimension = load_snapshots(inputs.staged_snapshots(spark, data_dir), f"{out}/program_dimension")
    verdicts = quality.quality_gate(read_validated(spark, paths["validated"]), spark.read.parquet(f"{out}/schedule_overlaps"),
                                    dimension, severe_threshold)
    sinks.write_parquet(verdicts.coalesce(1), f"{out}/gate")
    stored = spark.read.parquet(f"{out}/gate")
    return quality.enforce_gate(stored) if enforce else stored


def dashboard_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's numbers in long form: KPIs, labelled top programs, tenants.

    Columns: dataset, rank, label, value.
    """
    validated = inputs.stored_validated(spark, data_dir)
    enriched = stored(enrichment.enriched_valid_events(validated, inputs.typed_versions(spark, data_dir)), "enriched")
    kpis = reporting.quality_kpis(reporting.validation_counts(validated))
    names = ["total_events", "valid_events", "invalid_events", "valid_share_percent", "valid_minus_invalid"]
    kpi_rows = kpis.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("label"), F.col(n).cast("double").alias("value")) for n in names])).alias("k")) \
        .select(F.lit("kpi").alias("dataset"), F.lit(None).cast("int").alias("rank"), "k.label", "k.value")
    top = reporting.top_programs_labeled(enriched).select(
        F.lit("top_programs").alias("dataset"), "rank", F.col("program").alias("label"),
        F.col("total_viewing_minutes").alias("value"))
    tenants = reporting.tenants_by_volume(enriched).select(
        F.lit("events_by_tenant").alias("dataset"), F.lit(None).cast("int").alias("rank"),
        F.col("tenant").alias("label"), F.col("events").cast("double").alias("value"))
    return kpi_rows.unionByName(top).unionByName(tenants)


def models_fact(spark: SparkSession, data_dir: str, dimension: DataFrame, options: Options = MODELS) -> DataFrame:
    """The fact table of the SQL models: one row per record that passes three rules and each version it falls in.

    Times are read in ``options.source_zone`` and converted to UTC; there is no schedule rule
    and a NULL tenant is allowed. A version holds from its first local day up
    to, but not including, its last. Completion uses unrounded minutes and
    counts a missing duration as 100.
    """
    zone = options.source_zone
    events = (staging.staged_viewing_events_utc(tables.read_viewing_events(spark, data_dir, options.file_format), zone)
              .withColumnsRenamed({"start_time_utc": "start_time_ts", "end_time_utc": "end_time_ts"}))
    slots = (staging.staged_broadcast_schedule_utc(tables.read_broadcast_schedule(spark, data_dir, options.file_format), zone)
             .withColumnsRenamed({"broadcast_start_utc": "broadcast_start_ts",
                                  "broadcast_end_utc": "broadcast_end_ts"}))
    valid = flag_schedule_matches(events, slots).filter(~breaks_any(options.rules()))
    return enrichment.enrich_events(valid, dimension, options.validity_end, options.completion_basis,
                                    options.unknown_completion, zone).select(
        "event_id", "user_id", "content_id", "tenant", "event_type", "device_type", "start_time_ts",
        "end_time_ts", "has_schedule_match", "program_id", "program_title", "genre",
        "program_duration_minutes", "valid_from", "valid_to", "viewing_duration_minutes", "completion_rate")


def run_models(spark: SparkSession, data_dir: str, zone: str, output_dir: str | None) -> dict[str, str]:
    """Write the dimension with every snapshot a version, the fact table and the top programs."""
    out = _out(spark, data_dir, output_dir, "models")
    paths = {k: f"{out}/{k}" for k in ("dimension", "fact", "top_programs")}
    options = MODELS.with_(source_zone=zone)
    sinks.write_parquet(scd2.build_dimension(inputs.staged_snapshots(spark, data_dir), collapse=options.collapse_unchanged),
                        paths["dimension"])
    sinks.write_parquet(models_fact(spark, data_dir, spark.read.parquet(paths["dimension"]), options), paths["fact"])
    sinks.write_parquet(reporting.top_programs(spark.read.parquet(paths["fact"]), 3), paths["top_programs"])
    return paths


def branch_reconciliation(spark: SparkSession, data_dir: str, zone: str = staging.DEFAULT_SOURCE_ZONE) -> DataFrame:
    """Viewing records that this job and the SQL models keep, time or describe differently, per day and difference."""
    models = MODELS.with_(source_zone=zone)
    records = stored(reconciliation.judged_by_both(inputs.validated(spark, data_dir), models), "judged_by_both")
    dimension = scd2.build_dimension(inputs.staged_snapshots(spark, data_dir), collapse=models.collapse_unchanged)
    return reconciliation.branch_differences(records, inputs.typed_versions(spark, data_dir), dimension)


def models_fact_build(spark: SparkSession, data_dir: str, zone: str = staging.DEFAULT_SOURCE_ZONE,
                      output_dir: str | None = None) -> DataFrame:
    """Run the SQL-models branch and return its fact table."""
    return spark.read.parquet(run_models(spark, data_dir, zone, output_dir)["fact"])


def models_top_programs(spark: SparkSession, data_dir: str, zone: str = staging.DEFAULT_SOURCE_ZONE,
                        output_dir: str | None = None) -> DataFrame:
    """Run the SQL-models branch and return its three most-watched programs."""
    return spark.read.parquet(run_models(spark, data_dir, zone, output_dir)["top_programs"])
