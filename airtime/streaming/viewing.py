"""Continuous validation, deduplication, session upserts and hourly monitors.

Viewing records arrive as files; each job reads them with Structured Streaming
and checkpoints its progress. Sinks are written per micro-batch into a
``batch_id`` partition with dynamic overwrite, so a batch replayed after a
restart replaces its own output instead of adding to it: nothing is lost and
nothing is repeated.

What depends on earlier batches (seen sessions, hourly totals) is in Spark's own
state, so a batch costs no more for those before it. Totals are given in update
mode; every update is logged by batch, and the latest one per key is the result.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airtime.functions.numbers import from_hundredths, minutes_hundredths
from airtime.functions.times import hour_start, seconds_between
from airtime.operators import deliveries
from airtime.operators.staging import typed_viewing_events
from airtime.operators.validation import VALIDATED_COLUMNS, validate_events
from airtime.sources import sinks
from airtime.sources.load_store import KeyedStore
from airtime.sources.tables import VIEWING_EVENTS

BATCH = "batch_id"
_TS, _S, _L = T.TimestampNTZType(), T.StringType(), T.LongType()
_BATCH_FIELD = T.StructField(BATCH, T.IntegerType())
RAW_STORED = T.StructType(VIEWING_EVENTS.fields + [_BATCH_FIELD])
VALIDATED_STORED = T.StructType(VIEWING_EVENTS.fields + [
    T.StructField("start_time_ts", _TS), T.StructField("end_time_ts", _TS),
    T.StructField("has_schedule_match", T.BooleanType()),
    T.StructField("validation_reasons", T.ArrayType(_S)), T.StructField("validation_reason", _S),
    T.StructField("is_valid", T.BooleanType()), _BATCH_FIELD])
HOURLY_LOG = T.StructType([T.StructField("window_start", _TS), T.StructField("content_id", _S), T.StructField("sessions", _L),
                           T.StructField("_minutes_h", _L), T.StructField("arrived_until", _TS), _BATCH_FIELD])
# State is kept on disk, with only a part of it in memory, so it may outgrow an executor.
STATE_SETTINGS = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
                  "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
                  "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true"}
MONITOR_LOG = T.StructType([T.StructField("arrival_hour", _TS), T.StructField("total_events", _L),
                            T.StructField("invalid_events", _L), _BATCH_FIELD])
# Records count for an hour until this long after the hour has closed.
HOURLY_LATENESS = "25 hours"


def viewing_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Viewing records arriving as Parquet files under ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(VIEWING_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def table_pattern(data_dir: str, name: str) -> str:
    """A glob matching exactly the stored table ``name`` (file or folder)."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    # A batch is a partition of its own, so there is nothing to bring together.
    sinks.overwrite_partitions(df.withColumn(BATCH, F.lit(batch_id)), path, [BATCH], gathered=True)


def run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
        output_mode: str = "append", available_now: bool = True, state_partitions: int | None = None):
    """Start ``handler`` on every micro-batch; with ``available_now`` run to the end.

    ``state_partitions`` fixes how many partitions a stateful query keeps its
    state in; Spark records it in the checkpoint at the first start, so it is
    applied only while the query starts and the session setting is restored.
    The same holds for ``STATE_SETTINGS``.
    """
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    conf = stream.sparkSession.conf
    settings = STATE_SETTINGS | {"spark.sql.shuffle.partitions": str(state_partitions)} if state_partitions else {}
    previous = {name: conf.get(name, None) for name in settings}
    for name, value in settings.items():
        conf.set(name, value)
    try:
        query = writer.start()
        if available_now:
            query.awaitTermination()
        elif state_partitions:
            # the stream copies the session settings when its first batch starts
            while query.isActive and not query.recentProgress:
                time.sleep(0.2)
    finally:
        for name, value in previous.items():
            conf.unset(name) if value is None else conf.set(name, value)
    return query


def validate_stream(stream: DataFrame, schedule: DataFrame, valid_path: str, quarantine_path: str,
                    checkpoint: str, available_now: bool = True):
    """Judge each arriving record against the static schedule and split the output."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        judged = validate_events(typed_viewing_events(batch), schedule)
        _write_batch(judged.filter(F.col("is_valid")), valid_path, batch_id)
        _write_batch(judged.filter(~F.col("is_valid")), quarantine_path, batch_id)
    return run(stream, handle, checkpoint, available_now=available_now)


def dedup_stream(stream: DataFrame, first_path: str, checkpoint: str, available_now: bool = True,
                 state_partitions: int | None = None):
    """Pass on the first delivery of each session only, however late repeats arrive.

    Spark's state keeps the first delivery of every session with the times of
    the first and the last batch that had it; they are equal when it is new.
    """
    timed = stream.withColumn("_batch_time", F.current_timestamp())
    sessions = deliveries.first_delivery(timed, {"_first_batch": F.min("_batch_time"), "_last_batch": F.max("_batch_time")})

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.filter(F.col("_first_batch") == F.col("_last_batch")).drop("_first_batch", "_last_batch")
        _write_batch(new, first_path, batch_id)
    return run(sessions, handle, checkpoint, "update", available_now, state_partitions)


def current_sessions_table(spark: SparkSession, path: str) -> KeyedStore:
    """The stored table of current records, one per session."""
    return KeyedStore(spark, path, VIEWING_EVENTS, "event_id")


def current_sessions_stream(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True):
    """Keep the latest record per session in a stored table as deliveries arrive.

    Each batch is merged into the buckets of sessions that it touches. The
    latest delivery wins whatever the order, so a replayed batch changes nothing.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        current_sessions_table(batch.sparkSession, table_path).merge(batch, deliveries.upsert_latest)
    return run(stream, handle, checkpoint, available_now=available_now)


def _update_log(log_path: str) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, log_path, batch_id)
    return handle


def latest_updates(spark: SparkSession, log_path: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """The last logged update of every key."""
    log = sinks.read_store(spark, log_path, schema)
    values = [c for c in log.columns if c not in keys and c != BATCH]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def hourly_program_minutes_stream(stream: DataFrame, schedule: DataFrame, log_path: str, checkpoint: str,
                                  available_now: bool = True, state_partitions: int | None = None):
    """Valid viewing minutes per start hour and program, late rows up to a day.

    A record counts only when it arrives no later than 25 hours after its hour
    began; the test is on the row itself, so the totals do not depend on how
    the records are batched. Spark's state keeps the totals, and every batch
    logs those that it changed. Records that do not count still tell how far
    arrivals have got.
    """
    judged = validate_events(typed_viewing_events(stream), schedule).withColumn("window_start", hour_start("start_time_ts"))
    counts = F.coalesce(F.col("is_valid") & (F.col("received_at") <= F.col("window_start") + F.expr(f"INTERVAL {HOURLY_LATENESS}")), F.lit(False))
    minutes = F.when(counts, minutes_hundredths(seconds_between("start_time_ts", "end_time_ts")))
    totals = judged.groupBy("window_start", "content_id").agg(
        F.count_if(counts).alias("sessions"), F.sum(minutes).alias("_minutes_h"), F.max("received_at").alias("arrived_until"))
    return run(totals, _update_log(log_path), checkpoint, "update", available_now, state_partitions)


def invalid_ratio_stream(stream: DataFrame, schedule: DataFrame, log_path: str, checkpoint: str,
                         available_now: bool = True,
                         state_partitions: int | None = None):
    """Rows and invalid rows per arrival hour.

    Every row counts, whatever order its file arrives in, so hours are never
    closed; the state is one row per arrival hour. Updates are logged per
    batch; the latest update of each hour is its count.
    """
    judged = validate_events(typed_viewing_events(stream), schedule)
    per_hour = (judged.groupBy(hour_start("received_at").alias("arrival_hour"))
                .agg(F.count(F.lit(1)).alias("total_events"),
                     F.count_if(~F.col("is_valid")).alias("invalid_events"))
                .select("arrival_hour", "total_events", "invalid_events"))
    return run(per_hour, _update_log(log_path), checkpoint,
               output_mode="update", available_now=available_now, state_partitions=state_partitions)


def hourly_minutes_result(spark: SparkSession, log_path: str) -> DataFrame:
    """Totals per hour and program. ``is_final`` once arrivals have passed the hour's allowance."""
    latest = latest_updates(spark, log_path, ["window_start", "content_id"], HOURLY_LOG)
    arrived = sinks.read_store(spark, log_path, HOURLY_LOG).agg(F.max("arrived_until")).scalar()
    return (latest.filter(F.col("sessions") > 0)
            .select("window_start", "content_id", "sessions", from_hundredths("_minutes_h").alias("total_viewing_minutes"),
                    (F.col("window_start") + F.expr(f"INTERVAL {HOURLY_LATENESS}") < arrived).alias("is_final")))


def invalid_ratio_result(spark: SparkSession, log_path: str, max_ratio: float = 0.05) -> DataFrame:
    """Per arrival hour: rows, invalid rows, their ratio and the alert flag."""
    latest = latest_updates(spark, log_path, ["arrival_hour"], MONITOR_LOG)
    ratio = F.col("invalid_events") / F.col("total_events")
    return latest.select("arrival_hour", "total_events", "invalid_events", ratio.alias("invalid_ratio"),
                         (ratio > F.lit(max_ratio)).alias("alert"))


def validated_sinks(spark: SparkSession, valid_path: str, quarantine_path: str) -> DataFrame:
    """Both validation sinks together, one row per judged record."""
    valid = sinks.read_store(spark, valid_path, VALIDATED_STORED).drop(BATCH)
    bad = sinks.read_store(spark, quarantine_path, VALIDATED_STORED).drop(BATCH)
    return valid.unionByName(bad).select(*VALIDATED_COLUMNS)
