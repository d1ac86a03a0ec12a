"""Erasing viewers from what the daily runs have stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.plans import daily
from airtime.session import stored
from airtime.sources import sinks

NO_DATE = "__HIVE_DEFAULT_PARTITION__"


def event_stores(out: str) -> dict[str, str]:
    """The folders of viewing records that a daily run writes to ``out``, each partitioned by event date."""
    return {"valid": f"{out}/validated/verdict=valid", "invalid": f"{out}/validated/verdict=invalid", "enriched": f"{out}/enriched"}


def erase_viewers(spark: SparkSession, viewers: DataFrame, out: str) -> DataFrame:
    """Remove all rows of ``viewers`` (``user_id``) from the stored events in ``out`` and report them per store and day.

    Only event days that hold such rows are written again, and their old files
    go. The viewers are noted first, so later daily runs leave them out, and a
    stopped erasure is completed by starting it again. The report has one row
    for each store and changed day. Human-readable copies aren't changed.
    """
    new = viewers.select("user_id").filter(F.col("user_id").isNotNull()).distinct().join(daily.erased_viewers(spark, out), "user_id", "left_anti")
    stored(new, "new_erasures").write.mode("append").parquet(f"{out}/erased_viewers")
    erased = daily.erased_viewers(spark, out).distinct()
    report = []
    for name, path in event_stores(out).items():
        schema = daily.ENRICHED_STORED if name == "enriched" else daily.VALIDATED_STORED
        rows = sinks.read_store(spark, path, schema).drop("verdict")
        marked = rows.join(erased.withColumn("is_erased", F.lit(True)), "user_id", "left")
        # One row per changed day reaches the driver.
        days = (marked.groupBy("event_date").agg(F.count_if("is_erased").alias("erased"), F.count_if(F.col("is_erased").isNull()).alias("left"))
                .filter("erased > 0").collect())
        if days:
            _keep(rows, erased, path, {d.event_date: d.left for d in days})
        report += [(name, d.event_date, d.erased, d.left) for d in days]
    return spark.createDataFrame(report, "store string, event_date date, erased_rows long, remaining_rows long")


def _keep(rows: DataFrame, erased: DataFrame, path: str, days: dict) -> None:
    """Replace ``days`` of the store at ``path``, given with the number of rows to stay, by their rows of other viewers."""
    dated = [d for d in days if d is not None]
    changed = F.col("event_date").isin(dated) | (F.col("event_date").isNull() if None in days else F.lit(False))
    others = rows.filter(changed).join(erased, "user_id", "left_anti").select(rows.columns)
    # The new files take the place of the old ones only once all are written.
    sinks.overwrite_partitions(others, path, ["event_date"], gathered=True)
    for day in [d for d, left in days.items() if not left]:
        sinks.write_parquet(others.limit(0).drop("event_date"), f"{path}/event_date={day or NO_DATE}")
