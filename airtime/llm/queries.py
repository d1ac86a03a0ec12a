"""The operators of this package applied to whole tables, each result reduced to ids, counts and digests.

Every function takes a session and the folder that holds the tables.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import bpe, credentials, filter_audit, language_model, near_duplicates, packing, page_text, personal_data, quality, repeated_text, vectors


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_json(folder: str | None = None) -> str:
    """The byte-level BPE vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()


def fold(id_column: str, parts: int) -> Column:
    """A number from 0 to ``parts`` - 1 that depends on the id only."""
    return F.crc32(F.col(id_column).cast("string")) % parts


def span_text(kinds: tuple[str, ...] | None = None) -> Column:
    """Spans as ``kind:start:end``, joined by commas; of some kinds or of all."""
    spans = F.filter("spans", lambda s: s["kind"].isin(*kinds)) if kinds else F.col("spans")
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def span_report(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    return found.select("doc_id", *map(count_kind, kinds), F.sha2(span_text(kinds), 256).alias("base_sha256"), span_text().alias("spans"))


def credential_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document."""
    return span_report(credentials.find_credentials(read(spark, data_dir, "documents")), tuple(r.kind for r in credentials.BASE_RULES))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from three quarters of the labels."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    model = quality.fit(docs, labels.where(fold("doc_id", 4) != 2))
    return (docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), quality.quality_score(model, F.col("text"), spark).alias("score"))
            .withColumn("predicted", (F.col("score") >= quality.KEEP).cast("int")))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class and number of links of every document."""
    return near_duplicates.jaccard_join(read(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = read(spark, data_dir, "documents")
    return span_report(personal_data.find_personal_data(docs, personal_data.fit(docs)), personal_data.KINDS)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packing.pack(read(spark, data_dir, "documents"), tokenizer_json())


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every embedding, and whether it is the one to keep."""
    return (vectors.cosine_join(read(spark, data_dir, "embeddings"))
            .select("vec_id", "n_links", F.col("class_id").alias("component_id"), (F.col("vec_id") == F.col("class_id")).alias("kept")))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    return (bpe.encode_and_decode(read(spark, data_dir, "documents"), tokenizer_json())
            .select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_text(read(spark, data_dir, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of every document, learnt from six sevenths of them."""
    return (language_model.score_texts(read(spark, data_dir, "documents"), fold("doc_id", 7) != 2)
            .select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"))


def filter_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each language's documents, in every order."""
    return filter_audit.audit_filters(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 100 bytes or more that stand earlier."""
    return (repeated_text.remove_repeats(read(spark, data_dir, "documents"))
            .select("doc_id", "n_bytes", "n_removed", F.col("n_runs").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")))
