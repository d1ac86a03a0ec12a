"""Jobs that load, check and publish viewing day by day instead of rebuilding it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtime.operators import quality, staging
from airtime.operators.enrichment import enriched_valid_events
from airtime.operators.restatement import RUN_HOUR
from airtime.operators.validation import validate_events
from airtime.plans import inputs
from airtime.plans.daily import ENRICHED_STORED
from airtime.session import work_dir
from airtime.sources import tables
from airtime.sources.load_store import LoadStore


def run_date(received_at: Column | str) -> Column:
    """The day of the first daily run that starts at or after an arrival."""
    before = F.col(received_at) if isinstance(received_at, str) else received_at
    return F.date_add(F.to_date(before - F.expr(f"INTERVAL {RUN_HOUR} HOURS 0.000001 SECONDS")), 1)


def loaded_events(spark: SparkSession, store: str) -> LoadStore:
    """The store of enriched viewing that daily runs add to."""
    return LoadStore(spark, store, ENRICHED_STORED, "event_date date", "run_date date, new_rows long, received_until timestamp_ntz")


def load_arrivals(spark: SparkSession, data_dir: str, store: str, through: str | None = None) -> LoadStore:
    """Add viewing that arrived since the last load, up to the run of day ``through``.

    Only records that arrived later than all loaded ones are read, validated
    and enriched, against the whole schedule and all program versions. Each
    event day that gains rows gets new files; no stored file is rewritten. After
    missed runs one call does the work of all of them. A stopped load leaves
    nothing that counts, and loading again adds nothing.
    """
    loaded = loaded_events(spark, store)
    mark = loaded.ledger().agg(F.max("received_until")).first()[0]
    arrived = tables.read_viewing_events(spark, data_dir)
    if mark is not None:
        arrived = arrived.filter(F.col("received_at") > F.lit(mark).cast("timestamp_ntz"))
    if through is not None:
        arrived = arrived.filter(F.col("received_at") <= F.lit(through).cast("date").cast("timestamp_ntz") + F.expr(f"INTERVAL {RUN_HOUR} HOURS"))
    validated = validate_events(staging.typed_viewing_events(arrived), inputs.typed_schedule(spark, data_dir), by_time=True)
    fresh = loaded.write(enriched_valid_events(validated, inputs.typed_versions(spark, data_dir)).withColumn("event_date", F.to_date("start_time_ts")), gathered=True)
    loaded.count_in(fresh.groupBy("load", "event_date", run_date("received_at").alias("run_date"))
                    .agg(F.count("*").alias("new_rows"), F.max("received_at").alias("received_until")))
    return loaded


def incremental_event_load(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load what is new and return, per run and event day, the rows added and those that the day then has."""
    loaded = load_arrivals(spark, data_dir, output_dir or work_dir(spark, "loaded_events", source=data_dir))
    gains = loaded.ledger().groupBy("run_date", "event_date").agg(F.sum("new_rows").alias("new_rows"))
    so_far = Window.partitionBy("event_date").orderBy("run_date")
    return gains.withColumn("partition_rows", F.sum("new_rows").over(so_far))


def published_events(spark: SparkSession, store: str, schema) -> LoadStore:
    """The store of audited viewing that readers use."""
    return LoadStore(spark, store, schema, "event_date date", "release long, total_rows long, violating_rows long, published boolean")


def publish_audited(batch: DataFrame, store: str, enforce: bool = False) -> DataFrame:
    """Store newly enriched viewing, audit every row, and publish the days without violations.

    ``batch`` has the columns of enriched records with their reasons. It is
    written apart from what readers see. A clean day replaces what was
    published of it before, by one ledger entry and without copying; a day with
    violations keeps its earlier rows. Returns rows, violating rows and the
    decision per day. With ``enforce`` a held-back day raises, after the clean
    ones were published.
    """
    released = published_events(batch.sparkSession, store, batch.schema)
    number = (released.ledger().agg(F.max("release")).first()[0] or 0) + 1
    staged = released.write(batch.withColumn("event_date", F.to_date("start_time_ts")))
    released.count_in(staged.groupBy("load", "event_date")
                      .agg(F.count("*").alias("total_rows"), F.count_if(quality.violates_any()).alias("violating_rows"))
                      .withColumns({"release": F.lit(number).cast("long"), "published": F.col("violating_rows") == 0}))
    report = released.ledger().filter(F.col("release") == number).select("event_date", "total_rows", "violating_rows", "published")
    if enforce:
        held = [str(r.event_date) for r in report.filter(~F.col("published")).orderBy("event_date").collect()]
        if held:
            raise quality.QualityCheckFailed("days held back: " + ", ".join(held))
    return report


def read_published(spark: SparkSession, store: str, schema) -> DataFrame:
    """What readers see: of each event day the rows of its latest clean release."""
    released = published_events(spark, store, schema)
    return released.rows(released.latest("release", "published"))
