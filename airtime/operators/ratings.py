"""How many watch each airing, and what share of all viewing at that time it has."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtime.functions.times import seconds_between
from airtime.operators.intervals import slots_during_sessions, time_bucket


def seconds_watched_until(sessions: DataFrame, moments: DataFrame) -> DataFrame:
    """For each ``tenant`` and ``at`` of ``moments``, the ``watched`` seconds that all the tenant's sessions had run by then.

    That is the number of sessions running at the moment times its second, less
    the seconds at which they started, plus those at which others ended and
    less those at which these had started. Both sums run over the changes of
    one day at a time, and what came before it is added from sums of whole days.
    """
    changes = sessions.select("tenant", F.explode(F.array(
        F.struct(F.col("start_time_ts").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("end_time_ts").alias("at"), F.lit(-1).alias("change")))).alias("c")).select("tenant", "c.*")
    steps = (changes.unionByName(moments.select("tenant", "at", F.lit(0).alias("change"))).groupBy("tenant", "at").agg(F.sum("change").alias("running"))
             .withColumns({"day": F.to_date("at"), "second": time_bucket("at", 1).cast("decimal(15,0)")})
             .withColumn("weighted", (F.col("running") * F.col("second")).cast("decimal(36,0)")))
    before = Window.partitionBy("tenant").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    sums = {c: F.sum(c).cast("decimal(36,0)").alias(c) for c in ("running", "weighted")}
    days = steps.groupBy("tenant", "day").agg(*sums.values()).select(
        "tenant", "day", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in sums])
    so_far = Window.partitionBy("tenant", "day").orderBy("at")
    running, weighted = (F.sum(c).over(so_far) + F.col(f"{c}_before") for c in sums)
    return steps.join(days, ["tenant", "day"]).select("tenant", "at", (running.cast("decimal(20,0)") * F.col("second") - weighted).cast("long").alias("watched"))


def airing_ratings(sessions: DataFrame, schedule: DataFrame) -> DataFrame:
    """Average audience, distinct viewers and audience share of each slot that starts before it ends.

    ``sessions`` start before they end, one row each. Those of the slot's tenant
    and program count with the seconds that lie within the slot. The share
    divides these by the seconds that all the tenant's sessions spend within
    the slot's time, which are the difference of two running totals, so no
    session meets the slots of other programs. Without any such seconds the
    share is NULL.
    """
    start, end = F.col("broadcast_start_ts"), F.col("broadcast_end_ts")
    airings = schedule.filter(start < end)
    overlap = seconds_between(F.greatest("start_time_ts", "slot_start"), F.least("end_time_ts", "slot_end"))
    own = (slots_during_sessions(sessions, airings).groupBy("schedule_id")
           .agg(F.sum(overlap).alias("seconds"), F.count_distinct("user_id").alias("viewers")))
    bounds = airings.select("tenant", F.explode(F.array(start, end)).alias("at")).distinct()
    watched = seconds_watched_until(sessions, bounds)
    by_start, by_end = (watched.select("tenant", F.col("at").alias(at), F.col("watched").alias(name))
                        for at, name in (("broadcast_start_ts", "_before"), ("broadcast_end_ts", "_after")))
    rated = (airings.join(own, "schedule_id", "left").join(by_start, ["tenant", "broadcast_start_ts"], "left").join(by_end, ["tenant", "broadcast_end_ts"], "left"))
    seconds, total = F.coalesce("seconds", F.lit(0)), F.col("_after") - F.col("_before")
    return rated.select("schedule_id", "tenant", "channel_id", "program_id", (seconds / seconds_between(start, end)).alias("average_audience"),
                        F.coalesce("viewers", F.lit(0)).cast("long").alias("viewers"), F.when(total > 0, seconds / total).alias("share"))
