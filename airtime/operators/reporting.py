"""Aggregates and rankings over validated and enriched viewing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtime.functions.numbers import from_hundredths, hundredths_of, minutes_hundredths
from airtime.functions.rules import ALL_CODES
from airtime.functions.times import seconds_between

UNKNOWN_PROGRAM = "UNKNOWN_PROGRAM"
# Hash fan-out of the first stage of a per-group top-k.
TOP_K_FANOUT = 64


def _minutes_total(col: str = "viewing_duration_minutes") -> Column:
    """Exact sum of two-decimal minutes; NULLs skipped, NULL when all are NULL."""
    return from_hundredths(F.sum(hundredths_of(col)))


def by_minutes_then_program() -> list[Column]:
    """Most minutes first (NULL totals last), then program id with NULL last."""
    return [F.col("total_viewing_minutes").desc_nulls_last(), F.col("program_id").asc_nulls_last()]


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k (a global top-k)."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    spread: str | None = None, fanout: int = TOP_K_FANOUT) -> DataFrame:
    """The first ``k`` rows of every group in ``order``, with ``rank`` 1..k.

    A group can hold very many rows (a tenant with every program), so the
    ranking runs twice: first within ``fanout`` hash slices of each group
    (keyed by the ``spread`` column), keeping each slice's top ``k``, then over
    the at most ``fanout * k`` survivors of each group.
    """
    ranked = df
    if spread is not None:
        slice_col = F.pmod(F.xxhash64(F.col(spread)), F.lit(fanout))
        first = Window.partitionBy(*groups, slice_col).orderBy(*order)
        ranked = (df.withColumn("_slice_rank", F.row_number().over(first))
                  .filter(F.col("_slice_rank") <= k).drop("_slice_rank"))
    final = Window.partitionBy(*groups).orderBy(*order)
    return (ranked.withColumn("rank", F.row_number().over(final).cast("int"))
            .filter(F.col("rank") <= k))


def validation_counts(validated: DataFrame) -> DataFrame:
    """One row: all, valid and invalid records (zeros for no input)."""
    return validated.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(F.col("is_valid")).alias("valid_events"),
        F.count_if(~F.col("is_valid")).alias("invalid_events"),
    )


def viewing_minutes_by_program(enriched: DataFrame) -> DataFrame:
    """Exact total of rounded minutes per matched program; unmatched is one NULL group."""
    return enriched.groupBy("program_id").agg(_minutes_total().alias("total_viewing_minutes"))


def top_programs(enriched: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` programs with the most minutes; the NULL program competes too."""
    ranked = top_k(viewing_minutes_by_program(enriched), by_minutes_then_program(), k)
    return ranked.select("rank", "program_id", "total_viewing_minutes")


def top_programs_labeled(enriched: DataFrame, k: int = 3) -> DataFrame:
    """Top programs for display: the unmatched group is ``UNKNOWN_PROGRAM``."""
    return top_programs(enriched, k).select(
        "rank",
        F.coalesce(F.col("program_id"), F.lit(UNKNOWN_PROGRAM)).alias("program"),
        F.coalesce(F.col("total_viewing_minutes"), F.lit(0.0)).cast("double")
        .alias("total_viewing_minutes"))


def top_programs_per_tenant(enriched: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` programs with the most minutes within each tenant (NULL program competes)."""
    totals = enriched.groupBy("tenant", "program_id").agg(
        _minutes_total().alias("total_viewing_minutes"))
    return top_k_per_group(totals, ["tenant"], by_minutes_then_program(), k, spread="program_id") \
        .select("tenant", "rank", "program_id", "total_viewing_minutes")


def top_programs_per_day(enriched: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` programs with the most minutes on each start day."""
    totals = (enriched.filter(F.col("start_time_ts").isNotNull())
              .groupBy(F.to_date("start_time_ts").alias("event_date"), "program_id")
              .agg(_minutes_total().alias("total_viewing_minutes")))
    return top_k_per_group(totals, ["event_date"], by_minutes_then_program(), k, spread="program_id") \
        .select("event_date", "rank", "program_id", "total_viewing_minutes")


def validation_summary(counts: DataFrame, top: DataFrame) -> DataFrame:
    """One record: the three counts and the ranked top programs as a list.

    Both inputs are single-row or ``k``-row results, so the cross join pairs
    one row with one row.
    """
    ranked = top.agg(F.sort_array(F.collect_list(F.struct(
        "rank", "program_id", F.col("total_viewing_minutes").cast("double")
        .alias("total_viewing_minutes")))).alias("_ranked"))
    entries = F.transform("_ranked", lambda r: F.struct(
        r["program_id"].alias("program_id"),
        r["total_viewing_minutes"].alias("total_viewing_minutes")))
    return counts.crossJoin(ranked).select(
        F.col("total_events").alias("total_events_processed"), "valid_events", "invalid_events",
        entries.alias("top_3_programs_by_viewing_duration"))


def quality_kpis(counts: DataFrame) -> DataFrame:
    """Counts, the valid share in percent (0.0 without events) and valid minus invalid."""
    total, valid = F.col("total_events"), F.col("valid_events")
    share = F.when(total == 0, F.lit(0.0)).otherwise(valid.cast("double") / total * 100)
    return counts.select("total_events", "valid_events", "invalid_events",
                         share.alias("valid_share_percent"),
                         (valid - F.col("invalid_events")).alias("valid_minus_invalid"))


def tenants_by_volume(enriched: DataFrame) -> DataFrame:
    """Enriched valid records per non-NULL tenant, largest first."""
    return (enriched.filter(F.col("tenant").isNotNull()).groupBy("tenant")
            .agg(F.count(F.lit(1)).alias("events"))
            .orderBy(F.desc("events"), "tenant"))


def validation_reason_breakdown(validated: DataFrame, codes: Sequence[str] = ALL_CODES) -> DataFrame:
    """Failures per viewing day and reason code, with their share of the day's rows.

    One aggregation counts every code per day; the counts are then unpivoted,
    so the records are scanned and shuffled once.
    """
    day = F.to_date("start_time_ts").alias("event_date")
    counts = validated.groupBy(day).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.array_contains("validation_reasons", c)).alias(f"_n{i}")
          for i, c in enumerate(codes)])
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("reason"), F.col(f"_n{i}").alias("failures"))
                                  for i, c in enumerate(codes)]))
    return (counts.select("event_date", "_rows", stacked.alias("_r"))
            .select("event_date", "_r.reason", "_r.failures",
                    (F.col("_r.failures") / F.col("_rows")).alias("share"))
            .filter(F.col("failures") > 0))


def daily_invalid_ratio(validated: DataFrame, max_ratio: float = 0.05) -> DataFrame:
    """The invalid-record gate per viewing day (NULL day for unparseable starts)."""
    return (validated.groupBy(F.to_date("start_time_ts").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("total_events"),
                 F.count_if(~F.col("is_valid")).alias("invalid_events"))
            .withColumn("invalid_ratio", F.col("invalid_events") / F.col("total_events"))
            .withColumn("passed", F.col("invalid_ratio") <= F.lit(max_ratio)))


def daily_program_viewing(enriched: DataFrame) -> DataFrame:
    """Sessions, distinct viewers, minutes and mean completion per day and program."""
    rated = F.col("completion_rate")
    return (enriched.filter(F.col("start_time_ts").isNotNull())
            .groupBy(F.to_date("start_time_ts").alias("event_date"), "program_id")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count_distinct("user_id").alias("viewers"),
                 _minutes_total().alias("total_viewing_minutes"),
                 F.try_divide(F.sum(hundredths_of(rated)).cast("double"),
                              F.count(rated) * F.lit(100.0)).alias("avg_completion_rate")))


def viewing_by_genre_device(enriched: DataFrame) -> DataFrame:
    """Sessions and exact minutes per genre and device type (NULL groups kept)."""
    return (enriched.groupBy("genre", "device_type")
            .agg(F.count(F.lit(1)).alias("sessions"), _minutes_total().alias("total_viewing_minutes")))


def program_completion_profile(enriched: DataFrame) -> DataFrame:
    """Sessions, rated sessions, mean completion and full sessions per matched program."""
    rate = F.col("completion_rate")
    return (enriched.filter(F.col("program_id").isNotNull()).groupBy("program_id")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count(rate).alias("rated_sessions"),
                 F.try_divide(F.sum(hundredths_of(rate)).cast("double"),
                              F.count(rate) * F.lit(100.0)).alias("mean_completion_rate"),
                 F.count_if(rate == 100).alias("full_sessions")))


def user_daily_viewing(validated: DataFrame) -> DataFrame:
    """Valid sessions and exact total minutes per viewer and start day."""
    minutes_h = minutes_hundredths(seconds_between("start_time_ts", "end_time_ts"))
    return (validated.filter(F.col("is_valid") & F.col("user_id").isNotNull()
                             & F.col("start_time_ts").isNotNull())
            .groupBy("user_id", F.to_date("start_time_ts").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 from_hundredths(F.sum(minutes_h)).alias("total_viewing_minutes")))


def late_arrival_report(typed: DataFrame, cutoff_hour: int = 3) -> DataFrame:
    """Per viewing day, rows received after that day's batch cutoff (03:00 next day)."""
    day = F.to_date("start_time_ts")
    cutoff = F.date_add(day, 1).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(cutoff_hour))
    delay = seconds_between(cutoff, "received_at")
    late = day.isNotNull() & (F.col("received_at") > cutoff)
    return (typed.groupBy(day.alias("event_date"))
            .agg(F.count(F.lit(1)).alias("total_rows"),
                 F.count_if(late).alias("late_rows"),
                 F.max(F.when(late, delay)).alias("max_delay_seconds")))


def approx_distinct_viewers_by_program(enriched: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct viewers per program."""
    return (enriched.filter(F.col("program_id").isNotNull() & F.col("user_id").isNotNull())
            .groupBy("program_id")
            .agg(F.approx_count_distinct("user_id", rsd).alias("approx_viewers")))


def approx_daily_viewers_by_tenant(validated: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct viewers per tenant and start day."""
    return (validated.filter(F.col("is_valid") & F.col("user_id").isNotNull()
                             & F.col("start_time_ts").isNotNull())
            .groupBy("tenant", F.to_date("start_time_ts").alias("event_date"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("approx_viewers")))


def approx_viewing_minutes_quantiles_by_genre(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of session minutes per genre (sketch-based)."""
    m = F.col("viewing_duration_minutes")
    q = F.percentile_approx(m, [0.5, 0.9, 0.99], accuracy)
    return (enriched.filter(m.isNotNull()).groupBy("genre")
            .agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
            .select("genre", "sessions", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def weekly_viewer_retention(valid: DataFrame) -> DataFrame:
    """Active viewers per starting week and week since, with their share of all who started then.

    Weeks are named by their Monday. A viewer's weeks are gathered first (one
    value per week at most), so no viewer's sessions are ever sorted or joined.
    """
    weeks = (valid.filter(F.col("user_id").isNotNull() & F.col("start_time_ts").isNotNull())
             .groupBy("user_id").agg(F.collect_set(F.trunc(F.to_date("start_time_ts"), "week")).alias("weeks"))
             .select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")))
    active = weeks.groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_after")) \
        .agg(F.count(F.lit(1)).alias("active_viewers"))
    # Every viewer is active in the first week, so its count is the cohort's size.
    cohort = F.max(F.when(F.col("weeks_after") == 0, F.col("active_viewers"))).over(Window.partitionBy("cohort_week"))
    return (active.withColumn("cohort_viewers", cohort)
            .withColumn("retention_rate", F.col("active_viewers") / F.col("cohort_viewers")))
