import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizer_json():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()


@pytest.fixture(scope="session")
def hard_docs(spark):
    """Made-up rows with nulls, repeats, empty and very long texts, and columns named like the operators' own."""
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "a"), (5, "x" * 60_000), (6, "é 漢字 🙂 " * 3_000), (7, "1" * 30_000 + "@" * 50), (None, "no id here at all"),
            (None, None), (8, "same row twice in this table"), (8, "same row twice in this table"), (9, "same id"), (9, "other text"), (10, "\x00\x1c nul<|endoftext|>")]
    named = [(i, t, 0, "k", [1], t, i, i, 0.5) for i, t in rows]
    return spark.createDataFrame(named, "doc_id long, text string, n_tokens int, id string, spans array<int>, content string, size long, words long, score double")
