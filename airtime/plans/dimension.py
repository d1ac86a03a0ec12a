"""Program dimension jobs: full build, lookups, incremental loads and replay."""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.operators import restatement, scd2
from airtime.operators.enrichment import EVENT_COLUMNS, attach_program_version, add_viewing_metrics
from airtime.plans import inputs
from airtime.session import stored, work_dir
from airtime.sources import sinks
from airtime.sources.load_store import KeyedStore


def midpoint_cutoff(staged: DataFrame) -> Column:
    """The instant halfway through the snapshots' arrival stamps, as a scalar subquery."""
    lo, hi = F.min("extracted_at"), F.max("extracted_at")
    return staged.agg(F.timestamp_add("SECOND", F.floor(F.timestamp_diff("SECOND", lo, hi) / 2), lo)
                      .cast("timestamp_ntz")).scalar()


def _split(staged: DataFrame, cutoff: str | None) -> tuple[DataFrame, DataFrame]:
    """Snapshots extracted before the cutoff and the batch at or after it."""
    c = midpoint_cutoff(staged) if cutoff is None else F.lit(cutoff).cast("timestamp_ntz")
    return staged.filter(F.col("extracted_at") < c), staged.filter(F.col("extracted_at") >= c)


def scd2_row_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each staged snapshot's tracked attributes."""
    return scd2.scd2_row_hash(inputs.staged_snapshots(spark, data_dir))


def snapshot_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Program-days whose snapshots disagree; the build rejects them."""
    return scd2.snapshot_conflicts(inputs.staged_snapshots(spark, data_dir))


def scd2_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots at which a program's tracked attributes change."""
    accepted = scd2.accepted_snapshots(inputs.staged_snapshots(spark, data_dir))
    return scd2.change_points(accepted)


def program_dimension_build(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build the dimension from all snapshots, write it and the rejected program-days."""
    out = output_dir or work_dir(spark, "program_dimension", source=data_dir)
    staged = inputs.staged_snapshots(spark, data_dir)
    sinks.write_parquet(scd2.build_dimension(staged), f"{out}/dimension")
    sinks.write_parquet(scd2.snapshot_conflicts(staged), f"{out}/rejected_snapshots")
    return spark.read.parquet(f"{out}/dimension")


def current_program_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current title, genre and duration of every program in the dimension."""
    return scd2.current_metadata(scd2.build_dimension(inputs.staged_snapshots(spark, data_dir)))


def program_metadata_as_of(spark: SparkSession, data_dir: str, day: str | None = None,
                           current_only: bool = False) -> DataFrame:
    """Metadata in force on ``day``; by default the middle of the snapshot range."""
    staged = inputs.staged_snapshots(spark, data_dir)
    dim = scd2.build_dimension(staged)
    if day is not None:
        return scd2.metadata_as_of(dim, day, current_only)
    lo, hi = F.min("snapshot_date"), F.max("snapshot_date")
    mid = staged.agg(F.date_add(lo, (F.datediff(hi, lo) / 2).cast("int"))).scalar()
    rows = dim.filter((F.col("valid_from") <= mid) & (mid <= F.col("valid_to")))
    if current_only:
        rows = rows.filter(F.col("is_current"))
    return rows.select("program_id", *scd2.TRACKED)


def dimension_watermark(spark: SparkSession, data_dir: str, cutoff: str | None = None) -> DataFrame:
    """Latest version start of the dimension built from snapshots before the cutoff."""
    before, _ = _split(inputs.staged_snapshots(spark, data_dir), cutoff)
    return scd2.dimension_watermark(scd2.build_dimension(before))


def scd2_incremental_delta(spark: SparkSession, data_dir: str, cutoff: str | None = None) -> DataFrame:
    """Rebuilt rows after the watermark of the dimension as it stood at the cutoff."""
    staged = inputs.staged_snapshots(spark, data_dir)
    before, _ = _split(staged, cutoff)
    return scd2.incremental_delta(scd2.build_dimension(staged), scd2.build_dimension(before))


def load_snapshots(staged: DataFrame, store: str) -> DataFrame:
    """Bring the dimension in ``store`` up to date with ``staged`` and return it.

    Only snapshots extracted after all stored ones are new. Their programs are
    rebuilt from all their snapshots, and only the buckets of programs that
    hold them are read and written. The dimension is written before the
    snapshots, which tell how far loads have got, so a stopped load is repeated.
    """
    spark = staged.sparkSession
    snapshots = KeyedStore(spark, f"{store}/snapshots", staged.schema, "program_id")
    dimension = KeyedStore(spark, f"{store}/dimension", scd2.build_dimension(staged).schema, "program_id")
    new = staged if snapshots.mark is None else staged.filter(F.col("extracted_at") > F.lit(snapshots.mark).cast("timestamp_ntz"))
    buckets = snapshots.touched(new)
    if buckets:
        versions, retained = scd2.incremental_load(dimension.in_buckets(buckets), snapshots.in_buckets(buckets), new)
        dimension.replace(buckets, versions)
        snapshots.replace(buckets, retained, new.agg(F.max("extracted_at")).first()[0])
    return dimension.rows()


def program_dimension_incremental_load(spark: SparkSession, data_dir: str, cutoff: str | None = None,
                                       output_dir: str | None = None) -> DataFrame:
    """Load the snapshots extracted before the cutoff into a stored dimension, then the later ones.

    What the store already has is not loaded again.
    """
    out = output_dir or work_dir(spark, "program_dimension_incremental", source=data_dir)
    staged = inputs.staged_snapshots(spark, data_dir)
    load_snapshots(_split(staged, cutoff)[0], out)
    return load_snapshots(staged, out)


def _stored_marks(spark: SparkSession, log_path: str) -> dict:
    """The mark of each day in the changelog (one row per replayed day, a short list)."""
    try:
        log = spark.read.parquet(log_path)
    except AnalysisException as missing:
        if "PATH_NOT_FOUND" in str(missing):
            return {}
        raise
    return dict(log.select("replay_day", "mark").distinct().collect())


def dimension_daily_replay(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Replay the snapshots one extract day at a time and return the final state.

    Each day's load is stored as a partition of a changelog before the next day
    starts, with a mark of all snapshots extracted up to then. A rerun skips the
    days whose mark still holds, so a stopped replay resumes where it ended, and
    late snapshots redo their own day and those after it. The state after any
    day can be read back with ``scd2.state_from_changelog``.
    """
    out = output_dir or work_dir(spark, "dimension_daily_replay", source=data_dir)
    log_path = f"{out}/changelog"
    staged = inputs.staged_snapshots(spark, data_dir)
    content = F.sum(F.xxhash64(*staged.columns).cast("decimal(38,0)"))
    days = (staged.filter(F.col("extracted_at").isNotNull()).groupBy(F.to_date("extracted_at").alias("day"))
            .agg(F.count(F.lit(1)), content).orderBy("day").collect())
    marks, mark = _stored_marks(spark, log_path), ""
    for day, rows, checksum in days:
        mark = hashlib.sha256(f"{mark} {day} {rows} {checksum}".encode()).hexdigest()
        if marks.get(day) != mark:
            sinks.write_parquet(scd2.day_load(staged, day).withColumn("mark", F.lit(mark)), f"{log_path}/replay_day={day}")
    if not days:
        return scd2.build_dimension(staged)
    log = spark.read.parquet(log_path)
    return scd2.state_from_changelog(log.filter(F.col("replay_day").isin([day for day, *_ in days])))


def events_enriched_from_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid viewing enriched from the snapshot-built dimension.

    The dimension is stored first, as Spark splits the viewing of a popular
    program between tasks only where no window stands before the join.
    """
    dim = stored(scd2.build_dimension(inputs.staged_snapshots(spark, data_dir)), "dimension")
    valid = inputs.validated(spark, data_dir).filter(F.col("is_valid")).select(*EVENT_COLUMNS)
    joined = attach_program_version(valid, dim, extra_columns=("program_sk",))
    return add_viewing_metrics(joined).select(
        "event_id", "user_id", "content_id", "tenant", "event_type", "start_time_ts", "end_time_ts",
        "device_type", "received_at", "program_sk", "program_id", "program_title", "genre",
        "program_duration_minutes", "valid_from", "valid_to", "viewing_duration_minutes",
        "completion_rate")


def metadata_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewing days whose program metadata differs between the daily run and today."""
    valid = inputs.validated(spark, data_dir).filter(F.col("is_valid"))
    return restatement.metadata_restatement(valid, inputs.staged_snapshots(spark, data_dir))
