"""Similarity digests from a text's most improbable byte windows.

Every window of 64 bytes has an entropy. Windows whose entropy is rare in the
corpus are improbable; those that stay the rarest around for long are a text's
features. They go into a chain of Bloom filters of bounded load, and two texts
are alike as far as their filters overlap beyond chance.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import chunks, prefix_hashes, range_hashes, utf8

WINDOW = 64
LEVELS = 1024
# A feature must be the rarest of the windows around it for so many steps.
POPULARITY = 16
FILTER_BITS = 2048
FILTER_FEATURES = 160
CHANCE_MARGIN = 0.3
_CHUNK_BYTES = 1 << 19

# c * log2(c) for a byte that occurs c times in a window, as whole numbers so that sums are exact.
_TERMS = np.round(np.arange(WINDOW + 1) * np.log2(np.maximum(np.arange(WINDOW + 1), 1)) * (1 << 20)).astype(np.int64)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Level (0 to 1023) of the entropy of the window that starts at each byte, updated byte by byte."""
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for lag in range(1, WINDOW):
        same = (data[lag:] == data[:-lag]).view(np.uint8)
        before[lag:] += same
        after[:-lag] += same
    steps = (_TERMS[1:] - _TERMS[:-1])
    change = steps[before]
    change[WINDOW:] -= steps[after[:-WINDOW]]
    total = np.cumsum(change)[WINDOW - 1:]
    most = _TERMS[WINDOW]
    return (most - total) * (LEVELS - 1) // most


def level_counts(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """How many windows of all texts have each entropy level."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for _, texts in chunks(batch.column(0), _CHUNK_BYTES):
                data, offsets = utf8(texts)
                if len(data) >= WINDOW:
                    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
                    counts += np.bincount(entropy_levels(data)[row[:1 - WINDOW] == row[WINDOW - 1:]], minlength=LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS)), pa.array(counts)], names=["level", "n"])

    found = docs.select(text_column).mapInArrow(count, "level long, n long").groupBy("level").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(LEVELS, np.int64)
    counts[found["level"]] = found["n"]
    return counts


def features(texts: pa.Array, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each selected window, in order. A text shorter than a window is one feature itself."""
    data, offsets = utf8(texts)
    sums = prefix_hashes(data)
    size = np.diff(offsets)
    short = np.flatnonzero((size > 0) & (size < WINDOW))
    starts, ends = offsets[short], offsets[short + 1]
    if len(data) >= WINDOW:
        row = np.repeat(np.arange(len(texts)), size)
        inside = row[:1 - WINDOW] == row[WINDOW - 1:]
        keys = ranks[entropy_levels(data)] << 40 | np.arange(len(inside))
        keys[~inside] = np.iinfo(np.int64).max
        lowest = keys
        for step in (1, 2, 4, 8, 16, 32):
            lowest = np.minimum(lowest[:-step], lowest[step:]) if len(lowest) > step else lowest[:0]
        place = (1 << 40) - 1
        whole = row[:len(lowest)] == row[2 * WINDOW - 2:][:len(lowest)]
        popular = np.flatnonzero(np.bincount(lowest[whole] & place, minlength=1) >= POPULARITY)
        # The rarest window of each text counts in any case, so that no text is without features.
        long = np.flatnonzero(size >= WINDOW)
        if len(long):
            rarest = np.minimum.reduceat(keys, offsets[long]) & place
            popular = np.union1d(popular, rarest)
        starts, ends = np.concatenate([starts, popular]), np.concatenate([ends, popular + WINDOW])
    hashes = range_hashes(sums, starts, ends)
    owner = np.searchsorted(offsets, starts, "right") - 1
    order = np.lexsort((starts, hashes, owner))
    owner, hashes, starts = owner[order], hashes[order], starts[order]
    first = np.ones(len(owner), bool)
    first[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    owner, hashes, starts = owner[first], hashes[first], starts[first]
    order = np.argsort(starts, kind="stable")
    return owner[order], hashes[order]


def digests(texts: pa.Array, ranks: np.ndarray) -> list[str]:
    """Each text's chain of Bloom filters in base 64; empty for an empty text."""
    out = []
    for _, part in chunks(texts, _CHUNK_BYTES):
        row, hashes = features(part, ranks)
        count = np.bincount(row, minlength=len(part))
        number = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        filters = -(-count // FILTER_FEATURES)
        before = np.cumsum(filters) - filters
        bits = np.zeros((int(filters.sum()), FILTER_BITS), bool)
        for k in range(5):
            bits[before[row] + number // FILTER_FEATURES, (hashes >> np.uint64(11 * k)) % np.uint64(FILTER_BITS)] = True
        packed = np.packbits(bits, axis=1)
        out += [base64.b64encode(packed[a:a + n].tobytes()).decode() for a, n in zip(before.tolist(), filters.tolist())]
    return out


def likeness(one: str | None, other: str | None) -> float:
    """From 0 (no more in common than by chance) to 1 (equal)."""
    if (one or "") == (other or ""):
        return 1.0
    if not one or not other:
        return 0.0
    a, b = (np.unpackbits(np.frombuffer(base64.b64decode(x), np.uint8)).reshape(-1, FILTER_BITS).astype(np.float32) for x in sorted((one, other), key=lambda x: (len(x), x)))
    size_a, size_b = a.sum(1)[:, None], b.sum(1)[None]
    chance = size_a * size_b / FILTER_BITS
    least = np.minimum(size_a, size_b)
    floor = chance + CHANCE_MARGIN * (least - chance)
    scores = np.clip((a @ b.T - floor) / np.maximum(least - floor, 1e-9), 0, 1).max(1)
    return float((scores * size_a[:, 0]).sum() / size_a.sum())


class Fingerprints:
    """Digest and likeness columns with the window rarities of a corpus."""

    def __init__(self, spark: SparkSession, counts: np.ndarray):
        ranks = np.empty(LEVELS, np.int64)
        ranks[np.argsort(counts, kind="stable")] = np.arange(LEVELS)
        self.ranks = spark.sparkContext.broadcast(ranks)

    def of(self, text: Column) -> Column:
        """Digest of a text; null counts as empty, and equal texts have equal digests."""
        ranks = self.ranks

        @F.pandas_udf("string")
        def run(texts: pd.Series) -> pd.Series:
            return pd.Series(digests(pa.array(texts, pa.large_string(), from_pandas=True), ranks.value), dtype=object)

        return run(text)

    @staticmethod
    def likeness(one: Column, other: Column) -> Column:
        @F.pandas_udf("double")
        def run(a: pd.Series, b: pd.Series) -> pd.Series:
            return pd.Series([likeness(x, y) for x, y in zip(a, b)], dtype=float)

        return run(one, other)
