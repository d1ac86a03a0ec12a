"""Interval joins on the broadcast schedule.

Spark joins on equality keys and filters the range condition afterwards, so
every pair of rows sharing the keys is compared. A channel's history or a
program that airs everywhere would make that quadratic. Each operator here
therefore adds a time bucket to the join key: a slot is exploded into the
buckets it touches (normally one or two), and a point or a pair is looked up
only in the bucket that must contain it. The result is exact; the bucket only
bounds the work per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtime.functions.numbers import from_hundredths, minutes_hundredths
from airtime.functions.rules import LINEAR
from airtime.functions.times import OPEN_END_DATE, seconds_between

# Width of the time buckets used to look up the slot containing a session start.
MATCH_BUCKET_SECONDS = 3600
# Overlaps longer than this many minutes are severe.
SEVERE_OVERLAP_MINUTES = 10.0

# Ranges of up to so many days are spread over all hours or days they touch. Longer ones,
# mostly slots with a far-off end, are looked up as they are or only on days that matter.
SPREAD_DAYS = 31

_EPOCH_TEXT = "1970-01-01 00:00:00"


def time_bucket(ts: Column | str, seconds: int = MATCH_BUCKET_SECONDS) -> Column:
    """Index of the ``seconds``-wide bucket holding ``ts`` (zone-less)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    epoch = F.lit(_EPOCH_TEXT).cast("timestamp_ntz")
    return F.floor(seconds_between(epoch, c) / F.lit(seconds)).cast("bigint")


def sweep_chains(slots: DataFrame, keys: list[str], link_touching: bool = False) -> DataFrame:
    """Label each interval with the chain of overlapping intervals it belongs to.

    ``slots`` has the ``keys`` plus ``_id``, ``start`` and ``end`` with
    ``start < end`` (or ``<=`` when ``link_touching``). Intervals are swept
    in start order per key: one opens a new chain when it starts after the
    latest end seen so far (at or after it, unless touching intervals link).
    The sweep runs per key and start day; what earlier days contribute (their
    latest end and their open chain) is carried forward from small per-day
    aggregates, so no window ever holds a whole key. Adds ``chain``, the
    ``_id`` of the chain's first interval.
    """
    s = slots.withColumn("_day", F.to_date("start"))
    renamed = {k: f"_key{i}" for i, k in enumerate(keys)}
    days_before = Window.partitionBy(*renamed.values()).orderBy("_day") \
        .rowsBetween(Window.unboundedPreceding, -1)
    daily = (s.groupBy(*[F.col(k).alias(r) for k, r in renamed.items()], F.col("_day").alias("_d"))
             .agg(F.max("end").alias("_day_max_end"))
             .withColumnRenamed("_d", "_day")
             .withColumn("_carry_end", F.max("_day_max_end").over(days_before))
             .drop("_day_max_end"))
    s = s.join(daily, _same_key(s, daily, renamed)).drop(*renamed.values()) \
        .drop(daily["_day"])
    in_day = Window.partitionBy(*keys, "_day").orderBy("start", "end", "_id")
    latest = F.greatest(F.col("_carry_end"),
                        F.max("end").over(in_day.rowsBetween(Window.unboundedPreceding, -1)))
    opens = latest.isNull() | ((F.col("start") > latest) if link_touching else (F.col("start") >= latest))
    s = (s.withColumn("_opener", F.when(opens, F.col("_id")))
         .withColumn("_chain_in_day", F.last("_opener", ignorenulls=True).over(
             in_day.rowsBetween(Window.unboundedPreceding, 0))))
    day_chains = (s.groupBy(*[F.col(k).alias(r) for k, r in renamed.items()], F.col("_day").alias("_d"))
                  .agg(F.max_by("_chain_in_day", F.struct("start", "end", "_id")).alias("_last_chain"))
                  .withColumnRenamed("_d", "_day")
                  .withColumn("_carry_chain", F.last("_last_chain", ignorenulls=True).over(days_before))
                  .drop("_last_chain"))
    return (s.join(day_chains, _same_key(s, day_chains, renamed))
            .withColumn("chain", F.coalesce(F.col("_chain_in_day"), F.col("_carry_chain")))
            .drop(*renamed.values()).drop(day_chains["_day"])
            .drop("_day", "_carry_end", "_opener", "_chain_in_day", "_carry_chain"))


def _same_key(left: DataFrame, right: DataFrame, renamed: dict[str, str]) -> Column:
    cond = left["_day"] == right["_day"]
    for k, r in renamed.items():
        cond = cond & left[k].eqNullSafe(right[r])
    return cond


def _usable(start: Column, end: Column, end_inclusive: bool) -> Column:
    return start.isNotNull() & end.isNotNull() & ((start <= end) if end_inclusive else (start < end))


def slot_coverage(schedule: DataFrame, end_inclusive: bool = False) -> DataFrame:
    """Disjoint time ranges during which each tenant's program is on air.

    Overlapping slots of one tenant and program merge into one range (touching
    ones too when ends are inclusive), so any instant lies in at most one
    range. Slots that cannot contain an instant are left out.
    """
    start, end = F.col("broadcast_start_ts"), F.col("broadcast_end_ts")
    slots = (schedule.filter(_usable(start, end, end_inclusive)
                             & F.col("tenant").isNotNull() & F.col("program_id").isNotNull())
             .select("tenant", "program_id", F.col("schedule_id").alias("_id"),
                     start.alias("start"), end.alias("end")))
    chained = sweep_chains(slots, ["tenant", "program_id"], link_touching=end_inclusive)
    return (chained.groupBy("tenant", "program_id", "chain")
            .agg(F.min("start").alias("cover_start"), F.max("end").alias("cover_end"))
            .drop("chain"))


def _bucket_range(start: Column, end: Column, bucket_seconds: int) -> Column:
    return F.explode(F.sequence(time_bucket(start, bucket_seconds), time_bucket(end, bucket_seconds)))


def _is_long(start: Column, end: Column) -> Column:
    return F.abs(F.datediff(F.to_date(end), F.to_date(start))) > SPREAD_DAYS


def _over_days(ranges: DataFrame, keys: list[str], start: str, end: str, days: DataFrame) -> DataFrame:
    """One row of each range and ``day`` from its smaller to its larger time.

    A long range gets only those of its days that ``days`` (the ``keys`` and ``day``) has for its keys.
    """
    first, last = F.to_date(F.least(start, end)), F.to_date(F.greatest(start, end))
    spread = ranges.filter(~_is_long(F.col(start), F.col(end))).select("*", F.explode(F.sequence(first, last)).alias("day"))
    named = days.select(*[F.col(k).alias(f"_day_{k}") for k in keys], "day").distinct()
    on = F.col("day").between(first, last)
    for k in keys:
        on = on & F.col(k).eqNullSafe(F.col(f"_day_{k}"))
    long = ranges.filter(_is_long(F.col(start), F.col(end))).join(named, on).select(*ranges.columns, "day")
    return spread.unionByName(long)


def _inside(point: Column, start: Column, end: Column, end_inclusive: bool) -> Column:
    return (start <= point) & ((point <= end) if end_inclusive else (point < end))


def _with_latest_range(keyed: DataFrame, index: DataFrame, end_inclusive: bool) -> DataFrame:
    """``keyed`` with ``_slot_start``, the start of the range of ``index`` that holds a record's start, else NULL.

    Records and ranges are sorted together, so the latest range that began is
    the only one that can hold a record. Each task gets a stretch of time.
    """
    ranges = index.select(F.col("_slot_tenant").alias("tenant"), F.col("_slot_program").alias("content_id"), F.col("_slot_bucket").alias("_event_bucket"),
                          F.col("_slot_start").alias("start_time_ts"), F.struct("_slot_start", "_slot_end").alias("_range"))
    key = ["_event_bucket", "tenant", "content_id"]
    both = keyed.withColumn("_is_event", F.lit(True)).unionByName(ranges.withColumn("_is_event", F.lit(False)), allowMissingColumns=True)
    so_far = Window.partitionBy(*key).orderBy("start_time_ts", "_is_event").rowsBetween(Window.unboundedPreceding, 0)
    latest = both.repartitionByRange(*key).withColumn("_range", F.last("_range", ignorenulls=True).over(so_far)).filter("_is_event")
    held = _inside(F.col("start_time_ts"), F.col("_range._slot_start"), F.col("_range._slot_end"), end_inclusive)
    return latest.withColumn("_slot_start", F.when(held, F.col("_range._slot_start"))).drop("_range", "_is_event")


def flag_schedule_matches(events: DataFrame, schedule: DataFrame, end_inclusive: bool = False,
                          bucket_seconds: int = MATCH_BUCKET_SECONDS, by_time: bool = False) -> DataFrame:
    """Add ``has_schedule_match`` to typed viewing records, one flag per row.

    True when the record is ``linear`` and a slot of the same tenant and
    program (``program_id = content_id``) contains its start; the session end
    is ignored. Records join the disjoint on-air ranges on tenant, program and
    hour bucket, so each record meets at most one range and rows are neither
    repeated nor lost. Ranges of over a month, few per program, are joined
    without the bucket. Adaptive execution picks the joins by the measured size
    of the ranges and leaves out the second where there are no long ones.

    With ``by_time`` each task returns records of a stretch of time, so that
    they can be stored by day without moving them again. Streams can't do that.
    """
    cover = slot_coverage(schedule, end_inclusive)
    is_long = _is_long(F.col("cover_start"), F.col("cover_end"))
    long = cover.filter(is_long).select(F.col("tenant").alias("_long_tenant"), F.col("program_id").alias("_long_program"),
                                        F.col("cover_start").alias("_long_start"), F.col("cover_end").alias("_long_end"))
    index = cover.filter(~is_long).select(F.col("tenant").alias("_slot_tenant"),
                         F.col("program_id").alias("_slot_program"),
                         F.col("cover_start").alias("_slot_start"),
                         F.col("cover_end").alias("_slot_end"),
                         _bucket_range(F.col("cover_start"), F.col("cover_end"),
                                       bucket_seconds).alias("_slot_bucket"))
    keyed = events.withColumn("_event_bucket", time_bucket("start_time_ts", bucket_seconds))
    cond = ((keyed["tenant"] == index["_slot_tenant"])
            & (keyed["content_id"] == index["_slot_program"])
            & (keyed["_event_bucket"] == index["_slot_bucket"])
            & _inside(keyed["start_time_ts"], index["_slot_start"], index["_slot_end"], end_inclusive))
    joined = _with_latest_range(keyed, index, end_inclusive) if by_time else keyed.join(index, cond, "left")
    joined = joined.join(long, (joined["tenant"] == long["_long_tenant"]) & (joined["content_id"] == long["_long_program"])
                         & _inside(joined["start_time_ts"], long["_long_start"], long["_long_end"], end_inclusive), "left")
    on_air = F.col("_slot_start").isNotNull() | F.col("_long_start").isNotNull()
    flag = F.coalesce((F.col("event_type") == LINEAR) & on_air, F.lit(False))
    return (joined.withColumn("has_schedule_match", flag)
            .drop("_event_bucket", "_slot_tenant", "_slot_program", "_slot_start", "_slot_end",
                  "_slot_bucket", *long.columns))


def sessions_in_slots(sessions: DataFrame, schedule: DataFrame, end_inclusive: bool = False,
                      bucket_seconds: int = MATCH_BUCKET_SECONDS) -> DataFrame:
    """Pairs of a session and each slot of its tenant and program holding its start.

    ``sessions`` needs ``tenant``, ``content_id`` and ``start_time_ts``;
    ``schedule`` is typed and must keep ``schedule_id``. A session falls in at
    most the few slots covering one instant, so the output stays linear in the
    sessions.
    """
    start, end = F.col("broadcast_start_ts"), F.col("broadcast_end_ts")
    usable = schedule.filter(_usable(start, end, end_inclusive))
    slot = ["schedule_id", F.col("tenant").alias("_slot_tenant"), F.col("program_id").alias("_slot_program"),
            start.alias("_slot_start"), end.alias("_slot_end")]
    slots = usable.filter(~_is_long(start, end)).select(*slot, _bucket_range(start, end, bucket_seconds).alias("_slot_bucket"))
    long = usable.filter(_is_long(start, end)).select(*slot)

    def holds(slots: DataFrame) -> Column:
        return ((F.col("tenant") == slots["_slot_tenant"]) & (F.col("content_id") == slots["_slot_program"])
                & _inside(F.col("start_time_ts"), slots["_slot_start"], slots["_slot_end"], end_inclusive))

    bucket = time_bucket("start_time_ts", bucket_seconds)
    found = sessions.join(slots, holds(slots) & (bucket == slots["_slot_bucket"])).drop("_slot_bucket")
    return (found.unionByName(sessions.join(long, holds(long)))
            .drop("_slot_tenant", "_slot_program", "_slot_start", "_slot_end"))


def slots_during_sessions(sessions: DataFrame, schedule: DataFrame, bucket_seconds: int = MATCH_BUCKET_SECONDS) -> DataFrame:
    """Pairs of a session and each slot of its tenant and program that it overlaps, with ``slot_start`` and ``slot_end``.

    Both sides are spread over the time buckets they touch and meet in the one
    that holds the later start. Sessions and slots of over a month are joined
    without buckets. What starts at or after its end overlaps nothing.
    """
    starts, ends = ("start_time_ts", "slot_start"), ("end_time_ts", "slot_end")
    slots = schedule.select("schedule_id", F.col("tenant").alias("_slot_tenant"), F.col("program_id").alias("_slot_program"),
                            F.col("broadcast_start_ts").alias("slot_start"), F.col("broadcast_end_ts").alias("slot_end"))
    sides = [df.filter(F.col(a) < F.col(b)) for df, a, b in zip((sessions, slots), starts, ends)]
    long = [df.filter(_is_long(F.col(a), F.col(b))) for df, a, b in zip(sides, starts, ends)]
    short = [df.filter(~_is_long(F.col(a), F.col(b))) for df, a, b in zip(sides, starts, ends)]
    spread = [df.withColumn(c, _bucket_range(F.col(a), F.col(b), bucket_seconds)) for df, a, b, c in zip(short, starts, ends, ("_bucket", "_slot_bucket"))]
    overlap = ((F.col("tenant") == F.col("_slot_tenant")) & (F.col("content_id") == F.col("_slot_program"))
               & (F.col("start_time_ts") < F.col("slot_end")) & (F.col("slot_start") < F.col("end_time_ts")))
    meet = (F.col("_bucket") == F.col("_slot_bucket")) & (F.col("_bucket") == time_bucket(F.greatest(*starts), bucket_seconds))
    return (spread[0].join(spread[1], overlap & meet).drop("_bucket", "_slot_bucket")
            .unionByName(sides[0].join(long[1], overlap)).unionByName(long[0].join(short[1], overlap))
            .drop("_slot_tenant", "_slot_program"))


def schedule_overlap_pairs(schedule: DataFrame,
                           severe_minutes: float = SEVERE_OVERLAP_MINUTES) -> DataFrame:
    """Pairs of slots colliding on one tenant and channel, with the overlap measured.

    A pair (a, b) has ``a.schedule_id < b.schedule_id``, ``a.start < b.end``
    and ``b.start < a.end``: containment counts, touching does not, and
    reversed slots are taken as they are. Each slot is exploded into the days
    between its smaller and larger time, and a pair is kept only in the day of
    the later start, which both slots cover; so the self-join compares slots of
    one channel-day and needs no deduplication. Slots of over a month are
    exploded only into days on which their channel starts a slot.
    """
    start, end = F.col("broadcast_start_ts"), F.col("broadcast_end_ts")
    slots = (schedule.filter(start.isNotNull() & end.isNotNull())
             .select("tenant", "channel_id", "schedule_id",
                     start.alias("start"), end.alias("end"),
                     F.to_date(start).alias("start_day")))
    channel = ["tenant", "channel_id"]
    slots = _over_days(slots, channel, "start", "end", slots.select(*channel, F.col("start_day").alias("day")))
    a, b = slots.alias("a"), slots.alias("b")
    cond = ((F.col("a.tenant") == F.col("b.tenant"))
            & (F.col("a.channel_id") == F.col("b.channel_id"))
            & (F.col("a.day") == F.col("b.day"))
            & (F.col("a.schedule_id") < F.col("b.schedule_id"))
            & (F.col("a.start") < F.col("b.end"))
            & (F.col("b.start") < F.col("a.end"))
            & (F.col("a.day") == F.greatest(F.col("a.start_day"), F.col("b.start_day"))))
    pairs = a.join(b, cond, "inner").select(
        F.col("a.tenant").alias("tenant"), F.col("a.channel_id").alias("channel_id"),
        F.col("a.schedule_id").alias("schedule_id_1"), F.col("b.schedule_id").alias("schedule_id_2"),
        F.greatest(F.col("a.start"), F.col("b.start")).alias("overlap_start"),
        F.least(F.col("a.end"), F.col("b.end")).alias("overlap_end"),
    )
    minutes = from_hundredths(minutes_hundredths(seconds_between("overlap_start", "overlap_end")))
    return (pairs.withColumn("overlap_minutes", minutes)
            .withColumn("is_severe_overlap",
                        F.coalesce(F.col("overlap_minutes") > F.lit(severe_minutes), F.lit(False))))


def schedule_overlap_report(schedule: DataFrame,
                            severe_minutes: float = SEVERE_OVERLAP_MINUTES) -> DataFrame:
    """The overlap pairs ordered by tenant, channel and overlap descending."""
    return schedule_overlap_pairs(schedule, severe_minutes).orderBy(
        "tenant", "channel_id", F.desc("overlap_minutes"), "schedule_id_1", "schedule_id_2")


def overlap_conflict_groups(schedule: DataFrame) -> DataFrame:
    """Connected chains of colliding slots per tenant and channel.

    Two slots are linked when each starts before the other ends (touching is
    not linked); a group is a connected set of linked slots. Only proper slots
    (start before end) take part. One row per slot in a group of two or more,
    with the group's least id, size, first start and last end.
    """
    start, end = F.col("broadcast_start_ts"), F.col("broadcast_end_ts")
    chan = ["tenant", "channel_id"]
    slots = (schedule.filter(start.isNotNull() & end.isNotNull() & (start < end))
             .select(F.col("schedule_id").alias("_id"), *chan, start.alias("start"), end.alias("end")))
    chained = sweep_chains(slots, chan)
    groups = (chained.groupBy(F.col("tenant").alias("_g_tenant"), F.col("channel_id").alias("_g_channel"),
                              F.col("chain").alias("_g_chain"))
              .agg(F.min("_id").alias("group_id"), F.count("*").alias("group_size"),
                   F.min("start").alias("group_start"), F.max("end").alias("group_end"))
              .filter(F.col("group_size") >= 2))
    on = (chained["tenant"].eqNullSafe(groups["_g_tenant"])
          & chained["channel_id"].eqNullSafe(groups["_g_channel"])
          & (chained["chain"] == groups["_g_chain"]))
    return (chained.join(groups, on)
            .select(chained["_id"].alias("schedule_id"), chained["tenant"], chained["channel_id"],
                    "group_id", "group_size", "group_start", "group_end"))


def _with_known_ends(slots: DataFrame) -> DataFrame:
    """Let open-ended slots (9999-12-31) run to the end of the last day known.

    That is the day of the latest real end among all slots, or of the latest
    start of an open-ended one if that is later.
    """
    is_open = F.to_date("end") == F.lit(OPEN_END_DATE).cast("date")
    last = F.when(is_open, F.col("start")).otherwise(F.col("end") - F.expr("INTERVAL 1 SECOND"))
    known = slots.agg(F.date_add(F.to_date(F.max(last)), 1).cast("timestamp_ntz").alias("_known_end"))
    return (slots.crossJoin(F.broadcast(known))
            .withColumn("end", F.when(is_open, F.col("_known_end")).otherwise(F.col("end"))).drop("_known_end"))


def _split_by_day(df: DataFrame) -> DataFrame:
    """One row per calendar day a range touches, clipped to that day; empty pieces dropped."""
    midnight, next_midnight = F.col("air_date").cast("timestamp_ntz"), F.date_add("air_date", 1).cast("timestamp_ntz")
    return (df.select("*", F.explode(F.sequence(F.to_date("start"), F.to_date("end"))).alias("air_date"))
            .withColumn("_piece_seconds", seconds_between(F.greatest("start", midnight), F.least("end", next_midnight)))
            .filter(F.col("_piece_seconds") > 0))


def channel_daily_airtime(schedule: DataFrame) -> DataFrame:
    """Per channel and day: minutes on air (overlaps counted once), scheduled
    minutes (each slot counted in full) and the double-booked difference.

    Only proper slots (start before end) count, on every day they touch; an
    open-ended one (9999-12-31) counts up to the last day that the schedule
    knows. Merged on-air ranges come from the same per-day sweep as the
    conflict groups.
    """
    start, end = F.col("broadcast_start_ts"), F.col("broadcast_end_ts")
    chan = ["tenant", "channel_id"]
    slots = _with_known_ends(schedule.filter(start.isNotNull() & end.isNotNull() & (start < end))
                             .select(F.col("schedule_id").alias("_id"), *chan, start.alias("start"), end.alias("end")))
    merged = (sweep_chains(slots, chan, link_touching=True)
              .groupBy(*chan, "chain").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    on_air = _split_by_day(merged).groupBy(*chan, "air_date").agg(F.sum("_piece_seconds").alias("_on_air_s"))
    booked = (_split_by_day(slots).groupBy(*chan, "air_date")
              .agg(F.count(F.lit(1)).alias("slots"), F.sum("_piece_seconds").alias("_booked_s")))
    on = [on_air[c].eqNullSafe(booked[c]) for c in chan] + [on_air["air_date"] == booked["air_date"]]
    joined = on_air.join(booked, on).select(on_air["tenant"], on_air["channel_id"], on_air["air_date"],
                                            "slots", "_on_air_s", "_booked_s")
    return joined.select(
        "tenant", "channel_id", "air_date", "slots",
        from_hundredths(minutes_hundredths("_on_air_s")).alias("on_air_minutes"),
        from_hundredths(minutes_hundredths("_booked_s")).alias("scheduled_minutes"),
        from_hundredths(minutes_hundredths(F.col("_booked_s") - F.col("_on_air_s"))).alias("double_booked_minutes"))
