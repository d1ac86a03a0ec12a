"""Packing tokenized documents, in order, into training sequences of bounded length.

A dynamic programme chooses where each sequence ends. It prefers document and
sentence ends, and weighs the tokens of padding against the cost of cutting a
document. Sequences are padded to the full length, but those whose length is a
power of two go to batches of their own and need no padding.
"""

from __future__ import annotations


import json
import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .bpe import SPLIT, byte_alphabet
from .texts import chunks

SENTENCE_CUT = 12
INNER_CUT = 48
INNER_STEP = 64
END_OF_DOCUMENT = 0
# White space of so many characters is encoded apart.
LONG_RUN = 10_000
LONG_SPACE = regex.compile(rf"\p{{White_Space}}{{{LONG_RUN},}}+")

SCHEMA = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


@lru_cache(2)
def fast_encoding(tokenizer_json: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The tokenizer as a compiled encoding, and which of its tokens end a sentence."""
    spec = json.loads(tokenizer_json)
    byte_of = byte_alphabet()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    ends = np.zeros(max([*ranks.values(), *special.values()]) + 1, bool)
    ends[[i for t, i in ranks.items() if t.rstrip(b"\"')")[-1:] in (b".", b"!", b"?", b"\n")]] = True
    return tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special), ends


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of ``text``.

    The pattern that splits words steps back through white space, which fails
    for very long runs. All but the last character of such a run is a word of
    its own, or all of it before a special token and at the end of the text, so
    it is encoded apart.
    """
    parts, at = [], 0
    for run in LONG_SPACE.finditer(text) if len(text) >= LONG_RUN else ():
        is_last = run.end() == len(text) or text.startswith(tuple(encoding.special_tokens_set), run.end())
        end = run.end() - (not is_last)
        parts += [encoding.encode_to_numpy(text[at:run.start()], allowed_special="all"), np.array(encoding._encode_single_piece(text[run.start():end]), np.uint32)]
        at = end
    return np.concatenate([*parts, encoding.encode_to_numpy(text[at:], allowed_special="all")]).astype("<u4")


def choose_cuts(points: np.ndarray, penalties: np.ndarray, limit: int) -> list[int]:
    """Indexes into ``points`` where sequences end, for the least padding plus penalties.

    ``points`` are the allowed cuts in a stream of tokens, from 0 to its end,
    at most ``limit`` apart. The best start of a sequence that needs padding is
    the window's minimum of cost + position, which a monotone queue yields in
    constant time; starts at a power of two before the end add no padding.
    """
    n = len(points)
    exact: dict[int, list[int]] = {}
    for power in range(limit.bit_length()):
        start = np.searchsorted(points, points - (1 << power))
        for end in np.flatnonzero(points[start] == points - (1 << power)).tolist():
            exact.setdefault(end, []).append(int(start[end]))
    places, costs, extra = points.tolist(), [0.0] * n, penalties.tolist()
    source = [0] * n
    window: deque[tuple[float, int]] = deque([(0.0, 0)])
    for k in range(1, n):
        place = places[k]
        while places[window[0][1]] < place - limit:
            window.popleft()
        best, at = window[0]
        best += limit - place
        for start in exact.get(k, ()):
            if costs[start] < best:
                best, at = costs[start], start
        costs[k], source[k] = best + extra[k], at
        key = costs[k] + place
        while window and window[-1][0] >= key:
            window.pop()
        window.append((key, k))
    cuts, k = [], n - 1
    while k:
        cuts.append(k)
        k = source[k]
    return cuts[::-1]


def pack_stream(ids: np.ndarray, doc_ends: np.ndarray, sentence_ends: np.ndarray, limit: int) -> tuple[np.ndarray, ...]:
    """Pieces of a stream of documents: document number, start in the stream, length, sequence and place in it."""
    anchors = np.union1d(np.concatenate(([0], doc_ends)), sentence_ends)
    gaps = np.diff(anchors)
    between = min(INNER_STEP, limit)
    steps = (gaps - 1) // between
    inner = np.repeat(anchors[:-1], steps) + between * (1 + np.arange(steps.sum()) - np.repeat(np.cumsum(steps) - steps, steps))
    points = np.union1d(anchors, inner)
    penalties = np.full(len(points), float(INNER_CUT))
    penalties[np.searchsorted(points, anchors)] = SENTENCE_CUT
    penalties[np.searchsorted(points, doc_ends)] = 0
    ends = points[choose_cuts(points, penalties, limit)]
    starts = np.union1d(np.concatenate(([0], ends[:-1])), np.concatenate(([0], doc_ends[:-1])))
    lengths = np.diff(np.append(starts, len(ids)))
    sequence = np.searchsorted(ends, starts, "right")
    return np.searchsorted(doc_ends, starts, "right"), starts, lengths, sequence, starts - np.concatenate(([0], ends))[sequence]


def pack(docs: DataFrame, tokenizer_json: str, limit: int = 1024, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack all documents, each followed by token 0, into sequences of at most ``limit`` tokens (a power of two).

    Returns one row per piece: the document's id, ``start`` and ``length`` of
    the piece in its tokens, ``ids_crc32`` of these ids as little-endian 32-bit
    numbers, ``doc_tokens``, and the piece's ``sequence_id`` and ``offset``.
    Documents stay in the order of the table and are packed where they are
    read, without a shuffle, a few thousand at a time. A null text counts as
    empty, which leaves the closing token. Rows with equal or null ids are
    packed apart from each other; other columns are not read. An empty table
    gives no pieces.
    """
    if limit & (limit - 1):
        raise ValueError("the sequence length must be a power of two")
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, ends_sentence = fast_encoding(shared.value)
        sequences = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, texts in chunks(batch.column(1), 8 << 20):
                parts = []
                for text in texts.to_pylist():
                    parts += [encode(encoding, text), np.zeros(1, "<u4") + END_OF_DOCUMENT]
                ids = np.concatenate(parts)
                sizes = np.array([len(a) + 1 for a in parts[::2]])
                doc_ends = np.cumsum(sizes)
                doc, start, length, sequence, offset = pack_stream(ids, doc_ends, np.flatnonzero(ends_sentence[ids]) + 1, limit)
                raw = memoryview(ids.tobytes())
                crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(start.tolist(), (start + length).tolist())]
                columns = [start - (doc_ends - sizes)[doc], length, crc, sizes[doc], sequences + sequence, offset]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)).take(pa.array(doc)), *(pa.array(c, pa.int64()) for c in columns)],
                                                 names=["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
                sequences += int(sequence[-1]) + 1

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(run, f"id {kind}, {SCHEMA}").withColumnRenamed("id", id_column)
