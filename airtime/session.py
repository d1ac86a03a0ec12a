"""Session helpers: the session itself and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_LOCAL_WORK: dict[str, str] = {}


def build_session(app_name: str = "airtime", master: str | None = None) -> SparkSession:
    """A session with adaptive execution and skew-join splitting switched on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (builder
            .config("spark.ui.enabled", "false")
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .config("spark.sql.session.timeZone", "UTC")
            .getOrCreate())


def work_dir(spark: SparkSession, *parts: str, source: str | None = None) -> str:
    """A folder for job outputs and stream state under ``spark.checkpoint.dir``.

    ``source`` (the input folder) adds a subfolder of its own, so runs over
    different inputs never share outputs or stream checkpoints. On a cluster
    the setting must name a shared folder. Only a local session without the
    setting gets a fresh temporary folder of its own.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        sc = spark.sparkContext
        key = sc.applicationId
        if key in _LOCAL_WORK:
            base = _LOCAL_WORK[key]
        elif sc.master.startswith("local"):
            base = tempfile.mkdtemp(prefix="airtime-")
            _LOCAL_WORK[key] = base
            sc.setCheckpointDir(base + "/rdd-checkpoints")
        else:
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    tail = [hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]] if source else []
    return "/".join([base.rstrip("/"), "airtime", *parts, *tail])


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder among the job outputs, so that it is computed once however often it is read."""
    path = work_dir(df.sparkSession, name, uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
