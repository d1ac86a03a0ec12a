"""Every operator over odd rows and over an empty table."""

import pytest
from pyspark.sql import functions as F

from airtime.llm import bpe, credentials, fingerprints, language_model, near_duplicates, packing, page_text, personal_data, quality, vectors


def labels(spark):
    return spark.createDataFrame([(1, 1), (4, 0), (5, 1), (6, 0), (99, 1), (2, None)], "doc_id long, quality int")


def scored(spark, docs):
    model = quality.fit(docs, labels(spark))
    return docs.select("doc_id", quality.quality_score(model, F.col("text"), spark).alias("p"))


def fingerprinted(spark, docs):
    prints = fingerprints.Fingerprints(spark, fingerprints.level_counts(docs))
    return docs.select("doc_id", prints.of(F.col("text")).alias("f")).withColumn("same", prints.likeness(F.col("f"), F.col("f")))


OPERATORS = {
    "encode": lambda spark, docs, t: bpe.encode_and_decode(docs, t),
    "credentials": lambda spark, docs, t: credentials.find_credentials(docs),
    "personal_data": lambda spark, docs, t: personal_data.find_personal_data(docs, personal_data.fit(docs)),
    "quality": lambda spark, docs, t: scored(spark, docs),
    "fingerprints": lambda spark, docs, t: fingerprinted(spark, docs),
    "language_model": lambda spark, docs, t: language_model.score_texts(docs, F.col("doc_id") % 2 == 0),
    "page_text": lambda spark, docs, t: page_text.extract_text(docs.withColumn("url", F.lit("http://a.example/x")), "doc_id", "url", "text"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_result_for_each_row(spark, hard_docs, tokenizer_json, name):
    found = OPERATORS[name](spark, hard_docs, tokenizer_json).collect()
    ids = [r[0] for r in found]
    assert sorted(ids, key=str) == sorted((r.doc_id for r in hard_docs.collect()), key=str)
    assert OPERATORS[name](spark, hard_docs.limit(0), tokenizer_json).collect() == []


def test_similarity_join_gives_one_row_for_each_id(spark, hard_docs):
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.jaccard_join(hard_docs).collect()}
    assert set(found) == set(range(1, 11))
    assert found[1] == (1, 0) and found[2] == (2, 0) and found[3] == (3, 0)
    assert near_duplicates.jaccard_join(hard_docs.limit(0)).collect() == []


def test_packing_covers_each_row(spark, hard_docs, tokenizer_json):
    pieces = packing.pack(hard_docs, tokenizer_json, 64).collect()
    tokens = {r.doc_id: r.doc_tokens for r in pieces}
    assert tokens[1] == tokens[2] == 1 and max(r.offset + r.length for r in pieces) <= 64
    assert sum(r.length for r in pieces if r.doc_id == 6) == tokens[6]
    assert packing.pack(hard_docs.limit(0), tokenizer_json).collect() == []


def test_vectors_without_direction_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.0], 2), (4, None, 1), (5, [0.0, 0.0], 1), (6, [nan, 1.0], 1), (7, [inf, 1.0], 1), (8, [None, 1.0], 1),
            (9, [1.0, 0.0], None), (10, [], 1), (11, [1.0, 0.0, 0.0], 1), (12, [1.0, 0.1], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("content", F.lit("x"))
    found = {r.vec_id: (r.class_id, r.n_links) for r in vectors.cosine_join(table).collect()}
    assert found == {k: (k, 0) for k in range(3, 12)} | {1: (1, 2), 2: (1, 2), 12: (1, 2)}
    assert vectors.cosine_join(table.limit(0)).collect() == []
