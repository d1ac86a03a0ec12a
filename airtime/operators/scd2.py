"""Type 2 slowly changing program dimension built from daily snapshots.

Snapshots describe a program on a day. Identical rows count once; a program
whose snapshots for one day disagree has all of that day's rows rejected.
Consecutive equal snapshots collapse, so each kept snapshot starts a version
that runs to the day before the next one (or ``9999-12-31``). All windows are
partitioned by program (plus an optional ``scope``), and the snapshots are
hash-partitioned by program once, so deduplication, conflict detection and
both windows share a single shuffle.

Incremental loads rebuild only the programs a batch touches, from the retained
snapshots rather than from the dimension: once A, A collapsed into one
version, a late B between them could not be recovered from the dimension.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtime.functions.times import OPEN_END_DATE

TRACKED = ("program_title", "genre", "program_duration_minutes")
SNAPSHOT_FIELDS = ("program_id", *TRACKED, "snapshot_date")
DIMENSION_COLUMNS = ["program_sk", "program_id", "program_title", "genre",
                     "program_duration_minutes", "valid_from", "valid_to", "is_current"]


def row_hash(cols: Sequence[str] = TRACKED) -> Column:
    """Lower-case hex MD5 of the tracked values joined by ``|``, NULLs skipped."""
    return F.md5(F.concat_ws("|", *[F.col(c).cast("string") for c in cols]))


def surrogate_key(program_id: Column | str = "program_id", valid_from: Column | str = "valid_from") -> Column:
    """MD5 of ``program_id-yyyy-MM-dd``: stable across rebuilds of the same version."""
    pid = F.col(program_id) if isinstance(program_id, str) else program_id
    vf = F.col(valid_from) if isinstance(valid_from, str) else valid_from
    return F.md5(F.concat(pid, F.lit("-"), F.date_format(vf, "yyyy-MM-dd")))


def scd2_row_hash(staged: DataFrame) -> DataFrame:
    """Every staged snapshot with its tracked-attribute fingerprint."""
    return staged.select("program_id", "snapshot_date", *TRACKED, row_hash().alias("row_hash"))


def snapshot_conflicts(staged: DataFrame) -> DataFrame:
    """Program-days whose snapshots carry two or more different value sets."""
    return (staged.groupBy("program_id", "snapshot_date")
            .agg(F.count_distinct(F.struct(*TRACKED)).alias("distinct_values"),
                 F.count(F.lit(1)).alias("rows"))
            .filter(F.col("distinct_values") >= 2))


def accepted_snapshots(staged: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Deduplicated snapshots, without dateless rows and conflicting program-days."""
    keys = [*scope, "program_id"]
    distinct = (staged.filter(F.col("snapshot_date").isNotNull())
                .select(*scope, *SNAPSHOT_FIELDS)
                .repartition(*keys)
                .dropDuplicates())
    per_day = Window.partitionBy(*keys, "snapshot_date")
    return (distinct.withColumn("_versions_that_day", F.count(F.lit(1)).over(per_day))
            .filter(F.col("_versions_that_day") == 1).drop("_versions_that_day"))


def _same(a: str, b: Column) -> Column:
    return F.col(a).eqNullSafe(b)


def change_points(accepted: DataFrame, scope: Sequence[str] = (), collapse: bool = True) -> DataFrame:
    """Snapshots that start a version: a program's first, and each that differs
    from the previous accepted snapshot (NULL equals NULL)."""
    order = Window.partitionBy(*scope, "program_id").orderBy("snapshot_date")
    prev_date = F.lag("snapshot_date").over(order)
    unchanged = F.lit(True)
    for c in TRACKED:
        unchanged = unchanged & _same(c, F.lag(c).over(order))
    flagged = accepted.withColumns({"previous_snapshot_date": prev_date,
                                    "_unchanged": prev_date.isNotNull() & unchanged})
    kept = flagged.filter(~F.col("_unchanged")) if collapse else flagged
    return kept.select(*scope, "program_id", "snapshot_date", *TRACKED, "previous_snapshot_date")


def close_intervals(changes: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Versions with ``valid_to`` the day before the next start, or the open end."""
    order = Window.partitionBy(*scope, "program_id").orderBy("snapshot_date")
    nxt = F.lead("snapshot_date").over(order)
    return (changes.withColumn("_next_from", nxt)
            .select(*scope,
                    surrogate_key("program_id", "snapshot_date").alias("program_sk"),
                    "program_id", *TRACKED,
                    F.col("snapshot_date").alias("valid_from"),
                    F.coalesce(F.date_sub("_next_from", 1), F.lit(OPEN_END_DATE).cast("date"))
                    .alias("valid_to"),
                    F.col("_next_from").isNull().alias("is_current")))


def build_dimension(staged: DataFrame, scope: Sequence[str] = (), collapse: bool = True) -> DataFrame:
    """The whole dimension from staged snapshots (``extracted_at`` is ignored)."""
    accepted = accepted_snapshots(staged, scope)
    return close_intervals(change_points(accepted, scope, collapse), scope)


def current_metadata(dim: DataFrame) -> DataFrame:
    """Id, title, genre and duration of every current version."""
    return dim.filter(F.col("is_current")).select("program_id", *TRACKED)


def metadata_as_of(dim: DataFrame, day: str, current_only: bool = False) -> DataFrame:
    """The version of each program in force on ``day`` (both bounds inclusive)."""
    d = F.lit(day).cast("date")
    rows = dim.filter((F.col("valid_from") <= d) & (d <= F.col("valid_to")))
    if current_only:
        rows = rows.filter(F.col("is_current"))
    return rows.select("program_id", *TRACKED)


def dimension_watermark(dim: DataFrame) -> DataFrame:
    """One row: the latest ``valid_from`` anywhere in the dimension (NULL if empty)."""
    return dim.agg(F.max("valid_from").alias("watermark"))


def incremental_delta(rebuilt: DataFrame, existing: DataFrame) -> DataFrame:
    """Rebuilt rows starting strictly after the existing dimension's watermark.

    This is the simple watermark filter: it neither closes superseded versions
    nor catches versions dated on or before the watermark, and an empty
    existing dimension (NULL watermark) yields nothing. ``incremental_load``
    is the correct load.
    """
    mark = existing.agg(F.max("valid_from")).scalar()
    return rebuilt.filter(F.col("valid_from") > mark).select(*DIMENSION_COLUMNS)


def incremental_load(dim: DataFrame, retained: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply a batch of staged snapshots to a dimension.

    Returns the new dimension and the new retained snapshot store. Programs
    the batch touches are rebuilt from all their retained snapshots plus the
    batch and replace their old rows by key; untouched programs keep their
    rows. Applying the same batch again gives the same dimension, because the
    store deduplicates identical snapshots.
    """
    touched = batch.select("program_id").distinct()
    store = retained.unionByName(batch)
    rebuilt = build_dimension(store.join(touched, "program_id", "left_semi"))
    kept = dim.join(touched, "program_id", "left_anti")
    return kept.select(*DIMENSION_COLUMNS).unionByName(rebuilt.select(*DIMENSION_COLUMNS)), store


def day_load(staged: DataFrame, day: date) -> DataFrame:
    """What the load of extract day ``day`` writes when snapshots are loaded daily.

    The versions of every program that the day's snapshots touch, rebuilt from
    all its snapshots extracted up to that day. A touched program left without
    versions gets one row with a NULL key, which removes it from the state.
    """
    extract_day = F.to_date("extracted_at")
    touched = staged.filter((extract_day == F.lit(day)) & F.col("program_id").isNotNull()).select("program_id").distinct()
    history = staged.filter(extract_day <= F.lit(day)).join(touched, "program_id", "left_semi")
    versions = build_dimension(history).withColumnRenamed("program_id", "_version_program")
    return (touched.join(versions, F.col("program_id") == F.col("_version_program"), "left")
            .select(*DIMENSION_COLUMNS))


def state_from_changelog(changelog: DataFrame, through_day: str | None = None,
                         day_col: str = "replay_day") -> DataFrame:
    """The dimension after the replay of every day up to ``through_day`` (all if None)."""
    log = changelog if through_day is None else \
        changelog.filter(F.col(day_col) <= F.lit(through_day).cast("date"))
    latest = log.groupBy("program_id").agg(F.max(day_col).alias(day_col))
    return (log.join(latest, ["program_id", day_col], "left_semi")
            .filter(F.col("program_sk").isNotNull()).select(*DIMENSION_COLUMNS))


def upsert_by_key(target: DataFrame, delta: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows of ``delta`` replace rows of ``target`` with the same key; new keys are added.

    The result is written to a new location by the caller (plain Parquet
    cannot be merged in place).
    """
    keys = [key] if isinstance(key, str) else list(key)
    kept = target.join(delta.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(delta.select(*target.columns))
