"""The corpus pipeline's final result, and texts that its stages could stumble over."""

import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from airtime.llm import near_duplicates, packing, page_text, quality
from airtime.llm.queries import read


def test_packed_corpus_has_good_documents_once_and_whole(spark, sf_tiny, tokenizer_json):
    docs, stages = read(spark, sf_tiny, "documents"), {}
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stages[name] = stage(spark, kept, sf_tiny)
        assert kept.columns == docs.columns
    pieces = corpus_pipeline.run(spark, sf_tiny).collect()
    texts = {r.doc_id: r.text for r in kept.collect()}
    model = quality.fit(docs, read(spark, sf_tiny, "labels"))
    good = docs.where(quality.quality_score(model, F.col("text"), spark) >= quality.KEEP)
    chosen = {r.class_id for r in near_duplicates.jaccard_join(good).select("class_id").distinct().collect()}
    assert set(texts) == chosen == {p.doc_id for p in pieces} and len(chosen) > 20
    library = Tokenizer.from_str(tokenizer_json)
    for doc, text in texts.items():
        ids, at = [*library.encode(text or "", add_special_tokens=False).ids, 0], 0
        for p in sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start):
            assert p.start == at and p.ids_crc32 == zlib.crc32(np.array(ids[at:at + p.length], "<u4").tobytes())
            at += p.length
        assert at == len(ids)


def test_very_long_white_space_is_packed(spark, tokenizer_json):
    library, encoding = Tokenizer.from_str(tokenizer_json), packing.fast_encoding(tokenizer_json)[0]
    for text in (" " * 20_000, "a" + "\n" * 20_000 + "b", "\t " * 10_000 + " word", "x" + " \n" * 9_000 + "<|endoftext|>", "\r\n" * 9_999 + "'s", "　" * 15_000 + "é"):
        assert packing.encode(encoding, text).tolist() == library.encode(text, add_special_tokens=False).ids
    longest = spark.createDataFrame([(1, " " * 1_000_000 + "end"), (2, "\n" * 1_000_000)], "doc_id long, text string")
    for limit in (32, 1024):
        pieces = packing.pack(longest, tokenizer_json, limit).collect()
        assert max(p.offset + p.length for p in pieces) <= limit
        assert {p.doc_id: p.doc_tokens for p in pieces} == {i: len(packing.encode(encoding, t)) + 1 for i, t in longest.collect()}


def test_a_very_long_attribute_leaves_no_trace(spark):
    """The page is made up; its attribute holds what looks like markup and text."""
    html = f'<html><body><article><p data-x="{"<p>inside</p> > " * 70_000}">Seen</p><p title=\'{"<b>" * 3_000}\'>too</p></article></body></html>'
    pages = spark.createDataFrame([(1, "http://a.example/1", html)], "page_id long, url string, html string")
    assert page_text.extract_text(pages).first().text == "Seen\ntoo"
