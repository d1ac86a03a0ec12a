"""Writers for job outputs.

Every writer replaces its target, so rerunning a job on the same input leaves
the same files. Partitioned writers replace only the partitions they produce.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Quotes are doubled and nothing is trimmed, so every text survives writing and reading.
CSV_TEXT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# Stored records take about a quarter less room than with Spark's default.
COMPACT = {"compression": "zstd"}


def _by_partition(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Group rows of one output partition into few tasks before writing.

    Adaptive execution sizes the resulting tasks (splitting a hot partition,
    merging small ones), so each output folder gets a few reasonably sized
    files instead of one small file per input task.
    """
    return df.hint("rebalance", *partition_by)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, gathered: bool = False) -> None:
    """Overwrite ``path`` with ``df`` as Parquet, optionally partitioned.

    ``gathered`` says that each task has rows of few partitions already, so they aren't moved again.
    """
    if partition_by:
        (df if gathered else _by_partition(df, partition_by)).write.mode("overwrite").options(**COMPACT).partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], gathered: bool = False) -> None:
    """Replace only the partitions present in ``df``; others stay untouched. ``gathered`` is as in ``write_parquet``."""
    ((df if gathered else _by_partition(df, partition_by)).write.mode("overwrite").options(**COMPACT, partitionOverwriteMode="dynamic")
     .partitionBy(*partition_by).parquet(path))


def _flatten_arrays(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            cols.append(F.concat_ws(",", F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv_copy(df: DataFrame, path: str, renames: dict[str, str] | None = None) -> None:
    """A headed CSV copy for people, compressed with gzip: arrays are joined by commas before writing.

    Text keeps its spaces, quotes, backslashes and line breaks; ``read_csv_copy`` restores it.
    """
    flat = _flatten_arrays(df)
    for old, new in (renames or {}).items():
        flat = flat.withColumnRenamed(old, new)
    flat.write.mode("overwrite").options(**CSV_TEXT, compression="gzip").csv(path)


def read_csv_copy(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """All columns of a headed CSV copy as text."""
    text = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.options(**CSV_TEXT, multiLine=True).schema(text).csv(path)


def write_json_record(df: DataFrame, path: str) -> None:
    """Write records as JSON lines, keeping NULL fields."""
    df.coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(path)


def publish(df: DataFrame, name: str, kind: str = "view") -> DataFrame:
    """Expose a result under ``name`` as a temporary view or a managed table."""
    if kind == "view":
        df.createOrReplaceTempView(name)
    elif kind == "table":
        df.write.mode("overwrite").saveAsTable(name)
    else:
        raise ValueError(f"unknown kind {kind!r}")
    return df


def read_store(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Stored output with its declared schema; empty when nothing is stored yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if "PATH_NOT_FOUND" in str(missing):
            return spark.createDataFrame([], schema)
        raise
