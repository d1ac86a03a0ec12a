"""Integrity checks on supplied program versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtime.functions.times import OPEN_END_DATE


def program_version_integrity(versions: DataFrame) -> DataFrame:
    """Programs whose versions overlap, leave gaps, lack one open version or
    have unreadable bounds.

    Overlapping pairs are counted without listing pairs: of the n(n-1)/2
    pairs, those that do not overlap are exactly the pairs where one range
    ends before the other starts, and a sweep over starts and ends in day
    order counts, for every start, the ends strictly before it. Gaps are
    counted by a sweep in start order against the latest end so far.
    """
    vf, vt = F.col("valid_from"), F.col("valid_to")
    bad = vf.isNull() | vt.isNull() | (vt < vf)
    per_program = versions.groupBy("program_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(bad).alias("bad_bounds"),
        F.count_if(vt == F.lit(OPEN_END_DATE).cast("date")).alias("open_versions"))

    ok = versions.filter(~bad).select("program_id", "valid_from", "valid_to")
    # Sweep 1: ends strictly before each start. Starts sort before ends on the same day.
    points = ok.select("program_id", F.col("valid_from").alias("day"), F.lit(0).alias("kind")) \
        .unionByName(ok.select("program_id", F.col("valid_to").alias("day"), F.lit(1).alias("kind")))
    by_day = Window.partitionBy("program_id").orderBy("day", "kind") \
        .rowsBetween(Window.unboundedPreceding, 0)
    swept = points.withColumn("_ends_so_far", F.sum("kind").over(by_day))
    disjoint = (swept.filter(F.col("kind") == 0).groupBy("program_id")
                .agg(F.sum("_ends_so_far").alias("_disjoint"), F.count(F.lit(1)).alias("_n")))
    overlaps = disjoint.select(
        "program_id",
        (F.col("_n") * (F.col("_n") - 1) / 2 - F.col("_disjoint")).cast("bigint").alias("overlapping_pairs"))
    # Sweep 2: a gap opens where a range starts more than a day after the latest end so far.
    by_start = Window.partitionBy("program_id").orderBy("valid_from", "valid_to") \
        .rowsBetween(Window.unboundedPreceding, -1)
    latest_end = F.max("valid_to").over(by_start)
    gaps = (ok.withColumn("_gap", latest_end.isNotNull() & (F.col("valid_from") > F.date_add(latest_end, 1)))
            .groupBy("program_id").agg(F.count_if("_gap").alias("gaps")))
    result = (per_program.join(overlaps, "program_id", "left").join(gaps, "program_id", "left")
              .select("program_id", "versions", "bad_bounds",
                      F.coalesce("overlapping_pairs", F.lit(0)).cast("bigint").alias("overlapping_pairs"),
                      F.coalesce("gaps", F.lit(0)).cast("bigint").alias("gaps"),
                      "open_versions"))
    return result.filter((F.col("bad_bounds") > 0) | (F.col("overlapping_pairs") > 0)
                         | (F.col("gaps") > 0) | (F.col("open_versions") != 1))
