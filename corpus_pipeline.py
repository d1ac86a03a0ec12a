"""From raw documents to packed training sequences: drop bad texts, then near-duplicates, redact personal data, pack.

Each stage takes (spark, docs, data_dir) and works on what the stage before it
kept. ``run`` writes every stage's result under the shared work folder and
reads it again, so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm import near_duplicates, packing, personal_data, quality
from airtime.llm.queries import read, tokenizer_json
from airtime.session import work_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, which learns from the labels in ``data_dir``."""
    model = quality.fit(docs, read(spark, data_dir, "labels"))
    return docs.where(quality.quality_score(model, F.col("text"), spark) >= quality.KEEP)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near-duplicates, the one with the smallest id."""
    others = near_duplicates.jaccard_join(docs).where("doc_id <> class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with the kind of each find in place of personal data, and ``n_chars`` to match."""
    redacted = docs.withColumn("text", personal_data.redacted(personal_data.fit(docs), F.col("text"), spark))
    return redacted.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.length("text").cast("long"))) if "n_chars" in docs.columns else redacted


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents, packed into sequences of 1024 tokens."""
    return packing.pack(docs, tokenizer_json())


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = read(spark, data_dir, "documents")
    folder = work_dir(spark, "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
