"""Reading run-summary JSON back into one record.

Summary folders may hold part files in several shapes: one object per line, a
pretty-printed object, an array of objects, empty files and files with a bad
line. Each file is read whole (summaries are one small record per run), parsed
first as a single JSON document and otherwise line by line; unparseable lines
and empty files are skipped. Each field then takes its last non-NULL value in
path and record order. Minutes may arrive as numbers or quoted numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airtime.errors import PipelineError

_RAW_ENTRY = T.StructType([T.StructField("program_id", T.StringType()),
                           T.StructField("total_viewing_minutes", T.StringType())])
_CORRUPT = "_corrupt_record"
_RAW_RECORD = T.StructType([
    T.StructField("total_events_processed", T.StringType()),
    T.StructField("valid_events", T.StringType()),
    T.StructField("invalid_events", T.StringType()),
    T.StructField("top_3_programs_by_viewing_duration", T.ArrayType(_RAW_ENTRY)),
    T.StructField(_CORRUPT, T.StringType()),
])
_PARSE = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT}
SUMMARY_FIELDS = ["total_events_processed", "valid_events", "invalid_events",
                  "top_3_programs_by_viewing_duration"]


class NoSummaryRecord(PipelineError):
    """No readable summary record was found."""


def read_summary_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every readable record with its file path and position in the file."""
    files = (spark.read.text(folder, wholetext=True)
             .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("text"))
             .filter(F.length(F.trim("text")) > 0))
    as_array = F.from_json("text", T.ArrayType(_RAW_RECORD), _PARSE)
    as_object = F.from_json("text", _RAW_RECORD, _PARSE)
    body = F.trim("text")
    whole = F.when(body.startswith("[") & F.exists(as_array, lambda r: r[_CORRUPT].isNull()), as_array) \
        .when(body.startswith("{") & as_object[_CORRUPT].isNull(), F.array(as_object))
    lines = F.transform(F.filter(F.split("text", "\n"), lambda ln: F.length(F.trim(ln)) > 0),
                        lambda ln: F.from_json(ln, _RAW_RECORD, _PARSE))
    parsed = files.select("path", F.coalesce(whole, lines).alias("records"))
    return (parsed.select("path", F.posexplode("records").alias("pos", "rec"))
            .filter(F.col("rec").isNotNull() & F.col(f"rec.{_CORRUPT}").isNull()))


def merge_summary(records: DataFrame) -> DataFrame:
    """One row: each field's last non-NULL value in (path, position) order."""
    order = F.struct("path", "pos")

    def last_value(c):
        return F.max_by(c, F.when(c.isNotNull(), order))

    entries = F.transform(
        last_value(F.col("rec.top_3_programs_by_viewing_duration")),
        lambda e: F.struct(e["program_id"].alias("program_id"),
                           e["total_viewing_minutes"].try_cast("double").alias("total_viewing_minutes")))
    return records.agg(
        *[last_value(F.col(f"rec.{c}")).try_cast("bigint").alias(c) for c in SUMMARY_FIELDS[:3]],
        entries.alias("top_3_programs_by_viewing_duration"))


def read_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The merged summary record; fails when no readable record exists."""
    records = read_summary_records(spark, folder)
    if records.isEmpty():
        raise NoSummaryRecord(f"no summary record in {folder}")
    return merge_summary(records)
