"""Declared schemas and strict readers for the four raw input tables.

Every business field arrives as text exactly as exported; only the loader's
arrival stamps are typed. A reader checks the stored schema against the
declaration before planning anything, so a missing or retyped column fails the
job up front instead of silently producing NULLs. Readers select only the
declared columns, which keeps Parquet column pruning and filter pushdown intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airtime.errors import PipelineError
from airtime.sources.sinks import CSV_TEXT

_S = T.StringType()
_TS = T.TimestampNTZType()

VIEWING_EVENTS = T.StructType([
    T.StructField("event_id", _S), T.StructField("user_id", _S),
    T.StructField("content_id", _S), T.StructField("tenant", _S),
    T.StructField("event_type", _S), T.StructField("start_time", _S),
    T.StructField("end_time", _S), T.StructField("device_type", _S),
    T.StructField("received_at", _TS),
])

BROADCAST_SCHEDULE = T.StructType([
    T.StructField("schedule_id", _S), T.StructField("tenant", _S),
    T.StructField("channel_id", _S), T.StructField("program_id", _S),
    T.StructField("broadcast_start", _S), T.StructField("broadcast_end", _S),
])

PROGRAM_METADATA = T.StructType([
    T.StructField("program_id", _S), T.StructField("title", _S),
    T.StructField("genre", _S), T.StructField("duration_minutes", _S),
    T.StructField("production_year", _S), T.StructField("valid_from", _S),
    T.StructField("valid_to", _S),
])

PROGRAM_SNAPSHOTS = T.StructType([
    T.StructField("program_id", _S), T.StructField("program_title", _S),
    T.StructField("genre", _S), T.StructField("program_duration_minutes", _S),
    T.StructField("snapshot_date", _S), T.StructField("extracted_at", _TS),
])

SCHEMAS = {
    "viewing_events": VIEWING_EVENTS,
    "broadcast_schedule": BROADCAST_SCHEDULE,
    "program_metadata": PROGRAM_METADATA,
    "program_snapshots": PROGRAM_SNAPSHOTS,
}


class SchemaMismatch(PipelineError, ValueError):
    """A stored table lacks a declared column or holds it with another type."""


def conform(df: DataFrame, schema: T.StructType, name: str = "table") -> DataFrame:
    """Check ``df`` against ``schema`` and return exactly the declared columns."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(f"column {field.name} is {actual[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[f.name for f in schema.fields])


def table_path(data_dir: str, name: str, file_format: str = "parquet") -> str:
    """Path of raw table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.{file_format}"


def read_table(spark: SparkSession, data_dir: str, name: str, file_format: str = "parquet") -> DataFrame:
    """Read raw table ``name`` from ``data_dir``, stored as ``parquet`` or ``csv``, with its declared schema."""
    path = table_path(data_dir, name, file_format)
    if file_format == "csv":
        return read_csv_table(spark, path, name)
    return conform(spark.read.parquet(path), SCHEMAS[name], name)


def read_viewing_events(spark: SparkSession, data_dir: str, file_format: str = "parquet") -> DataFrame:
    """Raw viewing records (the fact table)."""
    return read_table(spark, data_dir, "viewing_events", file_format)


def read_broadcast_schedule(spark: SparkSession, data_dir: str, file_format: str = "parquet") -> DataFrame:
    """Raw broadcast slots."""
    return read_table(spark, data_dir, "broadcast_schedule", file_format)


def read_program_metadata(spark: SparkSession, data_dir: str, file_format: str = "parquet") -> DataFrame:
    """Raw program versions."""
    return read_table(spark, data_dir, "program_metadata", file_format)


def read_program_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw daily program snapshots."""
    return read_table(spark, data_dir, "program_snapshots")


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a headed CSV export of raw table ``name``, whose columns are found by name.

    Business fields keep every character, line breaks included; an empty field
    is NULL. Exports made before loading have no arrival stamps; those are NULL
    then. One file is read by one task, so a large export needs several files
    in the folder ``path``.
    """
    raw = spark.read.options(**CSV_TEXT, multiLine=True, mode="FAILFAST").csv(path)
    fields = {f.name: F.nullif(F.col(f.name), F.lit("")) if f.name in raw.columns else F.lit(None) for f in SCHEMAS[name].fields if f.name in raw.columns or f.dataType != _S}
    typed = {c: v.cast(SCHEMAS[name][c].dataType) for c, v in fields.items()}
    return conform(raw.withColumns(typed), SCHEMAS[name], name)


def read_source_table(spark: SparkSession, table: str, columns: list[str]) -> DataFrame:
    """Listed columns of a table registered in the session catalog."""
    return spark.read.table(table).select(*columns)
