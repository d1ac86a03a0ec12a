"""Near-duplicate texts: a Jaccard similarity join over word shingles with Bayesian pruning.

Texts that share a band of MinHash values are candidates. Their signatures are
compared a few values at a time; a pair is dropped as soon as the posterior
probability that its similarity reaches the threshold falls below a tolerance,
and the similarity of the others is computed exactly from their shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .groups import BLOCK_ROWS, by_key, classes, cut_lineage, in_blocks, link_rows
from .texts import chunks, mix, word_hashes

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# With 20 bands of 3 values, a pair at the threshold shares none with a probability of 6e-7.
BANDS, BAND_VALUES = 20, 3
VALUES = BANDS * BAND_VALUES
STEP = 12
TOLERANCE = 1e-6

_numbers = mix(np.arange(1, 2 * VALUES + 1, dtype=np.uint64))
_FACTORS = (_numbers[:VALUES] | np.uint64(1)).astype(np.uint32)
_MASKS = _numbers[VALUES:].astype(np.uint32)


def shingles(texts: pa.Array, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes of all texts, each text's first one, and a hash of its word sequence (0: no words).

    A text of fewer words has one shingle of all its words.
    """
    hashes, starts = word_hashes(texts)
    count = np.diff(starts)
    row = np.repeat(np.arange(len(texts)), count)
    place = np.arange(len(hashes)) - starts[row]
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    sums = np.zeros(len(hashes), np.uint64)
    left = count[row] - place
    for k in range(words):
        sums = sums * np.uint64(0x9E3779B97F4A7C15) + np.where(left > k, padded[k:k + len(hashes)], np.uint64(k + 1))
    whole = (left >= words) | (place == 0)
    ordered = np.cumsum(np.concatenate([[np.uint64(0)], mix(hashes + (place + 1).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))]), dtype=np.uint64)
    texts_hash = np.where(count > 0, mix(ordered[starts[1:]] - ordered[starts[:-1]] + np.uint64(1)) | np.uint64(1), np.uint64(0))
    return mix(sums[whole]), np.searchsorted(np.flatnonzero(whole), starts), texts_hash


def signatures(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """MinHash values of each non-empty run of shingles."""
    low = (values >> np.uint64(32)).astype(np.uint32)
    first = starts[:-1][np.diff(starts) > 0]
    out = np.empty((len(first), VALUES), np.uint32)
    for k in range(VALUES):
        out[:, k] = np.minimum.reduceat((low ^ _MASKS[k]) * _FACTORS[k], first)
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    keys = np.zeros((len(signature), BANDS), np.uint64)
    for k in range(BAND_VALUES):
        keys = mix(keys + signature[:, k::BAND_VALUES].astype(np.uint64) + np.uint64(k + 1))
    return mix(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def fewest_matches(threshold: float, tolerance: float = TOLERANCE) -> np.ndarray:
    """For 0, 1, ... compared values, how few may agree for the threshold to remain possible.

    From a uniform prior, the posterior probability of at least ``threshold``
    after m of n agreements is that of at most m successes in n + 1 draws.
    """
    least = []
    for n in range(VALUES + 1):
        tail, m = (1 - threshold) ** (n + 1), 0
        while tail < tolerance:
            m += 1
            tail += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        least.append(m)
    return np.array(least)


def similar(signature: np.ndarray, sets: list[np.ndarray], a: np.ndarray, b: np.ndarray, threshold: float, least: np.ndarray) -> np.ndarray:
    """Which of the pairs (a, b) have a Jaccard similarity of at least ``threshold``: pruned first, then exact."""
    matches = np.zeros(len(a), np.int64)
    open_ = np.arange(len(a))
    for first in range(0, VALUES, STEP):
        part = signature[:, first:first + STEP]
        matches[open_] += (part[a[open_]] == part[b[open_]]).sum(1)
        open_ = open_[matches[open_] >= least[first + STEP]]
    shared = np.zeros(len(a), np.int64)
    used = np.unique(np.concatenate([a[open_], b[open_]]))
    if len(open_) > 4 * len(used):  # many pairs among few texts: count common shingles by products of incidence blocks
        number = np.zeros(len(sets), np.int64)
        number[used] = np.arange(len(used))
        row = np.repeat(np.arange(len(used)), [len(sets[k]) for k in used])
        column = np.unique(np.concatenate([sets[k] for k in used]), return_inverse=True)[1]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common = np.zeros((len(used), len(used)), np.float32)
        for low in range(0, int(column[-1]) + 1, 4096):
            x, y = np.searchsorted(column, (low, low + 4096))
            block = np.zeros((len(used), 4096), np.float32)
            block[row[x:y], column[x:y] - low] = 1
            common += block @ block.T
        shared[open_] = common[number[a[open_]], number[b[open_]]].round()
    else:
        shared[open_] = [len(np.intersect1d(sets[x], sets[y], assume_unique=True)) for x, y in zip(a[open_].tolist(), b[open_].tolist())]
    size = np.array([len(s) for s in sets])
    good = open_[shared[open_] >= threshold * (size[a[open_]] + size[b[open_]] - shared[open_]) - 1e-9]
    return good


def jaccard_join(docs: DataFrame, threshold: float = THRESHOLD, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Link all texts whose word shingles have a Jaccard similarity of at least ``threshold``.

    Returns one row per id: ``class_id``, the smallest id that links lead to
    (its own if none), and ``n_links``, the number of other rows linked to it
    directly. Texts with the same words are compared once and count as linked.
    Empty, blank and null texts link with nothing. Rows that share an id are
    one document with several texts; rows without an id are left out. Other
    columns are not read.
    """
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in chunks(batch.column(1)):
                values, starts, whole = shingles(texts)
                filled = np.diff(starts) > 0
                keys = np.zeros((len(texts), BANDS), np.int64)
                if filled.any():
                    keys[filled] = band_keys(signatures(values, starts))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.array(whole.view(np.int64)), pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), BANDS).cast(pa.list_(pa.int64()))],
                                                 names=["id", "content", "bands"])

    rows = cut_lineage(source.mapInArrow(sketch, "id long, content long, bands array<long>"))
    texts = rows.where("content <> 0").groupBy("content").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"), F.min("bands").alias("bands"))
    texts = cut_lineage(texts)
    members = texts.select("content", F.explode("bands").alias("band"))
    # Of bands that hold the same texts one is enough.
    shared = (members.groupBy("band").agg(F.count("*").alias("size"), F.sum(F.xxhash64("content").cast("decimal(38,0)")).alias("sum"), F.min("content").alias("low"))
              .where("size > 1").groupBy("size", "sum", "low").agg(F.min("band").alias("band")).select("band", "size"))
    members = cut_lineage(members.join(shared, "band"))
    compared = (members.groupBy("content").agg(F.sort_array(F.collect_set("band")).alias("bands"))
                .join(texts.select("content", "first_id", "copies"), "content"))

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in chunks(batch.column(0)):
                rest = batch.slice(first, len(part))
                values, starts, whole = shingles(part)
                same = np.flatnonzero(whole.view(np.int64) == rest.column(1).to_numpy())
                signed = np.zeros((len(part), VALUES), np.uint32)
                signed[np.diff(starts) > 0] = signatures(values, starts) if len(values) else 0
                sets = [np.unique(values[starts[k]:starts[k + 1]]).tobytes() for k in same.tolist()]
                rest = rest.take(pa.array(same))
                yield pa.RecordBatch.from_arrays([rest.column(1), rest.column(2), rest.column(3), pa.array([signed[k].tobytes() for k in same.tolist()], pa.binary()), pa.array(sets, pa.binary())],
                                                 names=["content", "copies", "bands", "signature", "shingles"])

    ready = (source.join(compared, source.id == compared.first_id).select("text", "content", "copies", "bands")
             .mapInArrow(prepare, "content long, copies long, bands array<long>, signature binary, shingles binary"))
    least = fewest_matches(threshold)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in by_key(batches, 3):
            ids, first = np.unique(group["content"].to_numpy(), return_index=True)
            if len(ids) < 2:
                continue
            band, low, high = (group[k][0].as_py() for k in ("band", "block_a", "block_b"))
            group = group.take(pa.array(first)).combine_chunks()
            block = group["block"].to_numpy()
            a, b = np.triu_indices(len(ids), 1)
            if low != high:
                apart = block[a] != block[b]
                a, b = a[apart], b[apart]
            lists = group["bands"].combine_chunks()
            lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
            flat, owner = lists.flatten().to_numpy(), np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
            earlier = flat < band
            if earlier.any():  # pairs that also share an earlier band are compared there
                names, column = np.unique(flat[earlier], return_inverse=True)
                held = np.zeros((len(ids), len(names)), np.float32)
                held[owner[earlier], column] = 1
                fresh = (held @ held.T)[a, b] == 0
                a, b = a[fresh], b[fresh]
            signature = np.array([np.frombuffer(s, np.uint32) for s in group["signature"].to_pylist()])
            sets = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
            good = similar(signature, sets, a, b, threshold, least)
            if len(good):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in link_rows(ids, group["copies"].to_numpy(), a[good], b[good])], names=["content", "links", "root"])

    placed = in_blocks(members.join(ready, "content"), "band", "size", "content", BLOCK_ROWS)
    links = cut_lineage(placed.select("band", "block_a", "block_b", "block", "content", "copies", "bands", "signature", "shingles")
                        .mapInArrow(link, "content long, links long, root long"))
    return classes(rows.where("content <> 0").select("id", "content"), rows.select("id"), texts, links, id_column)
