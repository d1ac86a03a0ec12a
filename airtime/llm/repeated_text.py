"""Removing long passages that repeat, within a text or across texts, by sorting suffixes.

Two equal strings of 100 bytes have the same smallest hash among their short
substrings, at the same place. Suffixes are therefore sorted only where such a
place is, about one in 35, and each stands for the strings around it. Sampled
splitters deal the suffixes out by their first bytes. Each range is sorted, one
word of the sort key after the other, so that equal surroundings end up next to
each other and all but the first are repeats. Suffixes that begin alike in
different surroundings, mostly the ends of repeated passages, are left: their
strings are compared one by one in the same way, dealt out by hash, as many of
them may begin alike. Nothing is decided by a sample.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .texts import chunks, mix, powers, prefix_hashes, range_hashes, utf8

LEAST_BYTES = 100
# Places are chosen by hashes of so many bytes.
SEED_BYTES = 32
# Suffixes are chosen in parts of so many bytes, and repeats among about so many suffixes are found before the shuffle.
PART_BYTES = 1 << 21
STRETCH = 1 << 19
# Text whose suffixes one task sorts, and ranges of first bytes at most; beyond them, each range is dealt out by hash.
BUCKET_BYTES = 1 << 24
RANGES = 10_000
# Single strings that one task sorts.
BUCKET_STRINGS = 1 << 20
SAMPLED_TEXTS = 50

# Strings that begin at ``start`` and the ``n`` - 1 places after it, in the text named by ``id`` and ``mark``.
FIELDS = {"key": "long", "around": "long", "id": "long", "mark": "int", "start": "int", "n": "int"}
BUCKETS = "bucket long, " + ", ".join(f"{name} array<{kind}>" for name, kind in FIELDS.items())
FOUND = "id long, mark int, start int, n int, open boolean"

Strings = dict[str, np.ndarray]


def sort_key(data: np.ndarray, at: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Positive numbers that order suffixes by their first four bytes, then by a hash of their first ``SEED_BYTES``."""
    lead = sum(data[at + k].astype(np.int64) << (55 - 8 * k) for k in range(4))
    return lead | (seeds & np.uint64(0x7FFFFFFF)).astype(np.int64)


def choose_suffixes(data: np.ndarray, offsets: np.ndarray, least: int) -> Strings:
    """For all strings of ``least`` bytes within the texts, the suffixes that stand for them; ``row`` is their text's number."""
    found = []
    for first in range(0, max(len(data) - least + 1, 0), PART_BYTES):
        part = data[first:first + PART_BYTES + least - 1]
        sums, (_, down) = prefix_hashes(part), powers(len(part))
        seeds = mix((sums[SEED_BYTES:] - sums[:-SEED_BYTES]) * down[:len(part) - SEED_BYTES + 1])
        # The least hash of each string, with its place in the lowest bits; the first of equal ones counts.
        low = seeds & ~np.uint64((1 << 24) - 1) | np.arange(len(seeds), dtype=np.uint64)
        span, width = 1, least - SEED_BYTES + 1
        while span * 2 <= width:
            low, span = np.minimum(low[:-span], low[span:]), span * 2
        low = np.minimum(low[:len(low) - (width - span)], low[width - span:])
        place = (low & np.uint64((1 << 24) - 1)).astype(np.int64)
        last = offsets[1:] - least + 1 - first
        start = np.unique(np.concatenate([[0], np.flatnonzero(place[1:] != place[:-1]) + 1, offsets[:-1] - first, last]))
        start = start[(start >= 0) & (start < len(place))]
        end = np.append(start[1:], len(place))
        row = np.searchsorted(offsets, start + first, "right") - 1
        inside = start < last[row]
        start, end, row = start[inside], end[inside], row[inside]
        found.append({"key": sort_key(part, place[start], seeds[place[start]]), "around": range_hashes(sums, start, end - 1 + least).view(np.int64),
                      "row": row, "start": start + first - offsets[row], "n": end - start})
    return joined(found, ["key", "around", "row", "start", "n"])


def single_strings(data: np.ndarray, offsets: np.ndarray, row: np.ndarray, start: np.ndarray, n: np.ndarray, least: int) -> Strings:
    """The strings that begin at ``start`` and the ``n`` - 1 places after it, each as a suffix of its own."""
    sums = prefix_hashes(data)
    at = np.repeat(offsets[row] + start - np.cumsum(n) + n, n) + np.arange(n.sum())
    row, around = np.repeat(row, n), range_hashes(sums, at, at + least)
    key = mix(range_hashes(sums, at, at + SEED_BYTES) + around) >> np.uint64(1)
    return {"key": key.view(np.int64), "around": around.view(np.int64), "row": row,
            "start": at - offsets[row], "n": np.ones(len(at), np.int64)}


def joined(parts: list[Strings], names: list[str]) -> Strings:
    return {c: np.concatenate([np.zeros(0, np.int64), *(p[c] for p in parts)]) for c in names}


def take(strings: Strings, rows: np.ndarray) -> Strings:
    return {c: v[rows] for c, v in strings.items()}


def sorted_by(strings: Strings, keys: list[str]) -> Strings:
    """Multikey quicksort: by the first key, then only what is still equal by the next one, and so on."""
    order = np.argsort(strings[keys[0]])
    equal = np.diff(strings[keys[0]][order]) == 0
    for key in keys[1:]:
        tied = np.flatnonzero(np.append(equal, False) | np.append(False, equal))
        if not len(tied):
            break
        group = np.cumsum(np.append(True, ~equal))[tied]
        order[tied] = order[tied][np.lexsort((strings[key][order[tied]], group))]
        equal &= np.diff(strings[key][order]) == 0
    return take(strings, order)


def repeats(strings: Strings) -> tuple[Strings, np.ndarray]:
    """The strings in order, and which of them stand earlier too with all around them."""
    strings = sorted_by(strings, ["key", "around", "id", "mark", "start"])
    again = np.append(False, (np.diff(strings["key"]) == 0) & (np.diff(strings["around"]) == 0))[:len(strings["key"])]
    # The same string of two rows with one id and text is no repeat of itself.
    first = np.maximum.accumulate(np.where(again, 0, np.arange(len(again))))
    return strings, again & np.any([strings[c] != strings[c][first] for c in ("id", "mark", "start")], axis=0)


def in_runs(strings: Strings) -> Strings:
    """The same strings with neighbours put together."""
    strings = sorted_by(strings, ["id", "mark", "start"])
    ends = strings["start"] + strings["n"]
    begins = np.flatnonzero(np.append(True, (np.diff(strings["id"]) != 0) | (np.diff(strings["mark"]) != 0) | (strings["start"][1:] > ends[:-1]))[:len(ends)])
    runs = take(strings, begins)
    return runs | {"n": np.maximum.reduceat(ends, begins) - runs["start"] if len(begins) else runs["n"]}


class Buckets:
    """Ranges of suffixes by their first bytes. A key that fills several ranges is dealt out over them by what is around it."""

    def __init__(self, splitters: list[int], folds: int):
        self.splitters, self.folds = np.array(splitters, np.int64), folds

    def span(self, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.searchsorted(self.splitters, key, "left"), np.searchsorted(self.splitters, key, "right")

    def of(self, strings: Strings) -> np.ndarray:
        low, high = self.span(strings["key"])
        return (low + (strings["around"] & 0xFFFFFF) % (high - low + 1)) * self.folds + strings["key"] % self.folds

    def is_split(self, key: np.ndarray) -> np.ndarray:
        low, high = self.span(key)
        return high > low

    def pack(self, strings: Strings) -> pa.RecordBatch:
        """One row for each bucket, with the first of equal strings; what is already known to repeat goes along without a key."""
        strings, again = repeats(strings)
        known, rest = in_runs(take(strings, again)), take(strings, ~again)
        bucket = self.of(rest)
        rest = take(rest, order := np.argsort(bucket, kind="stable"))
        held, begin = np.unique(bucket[order], return_index=True)
        columns = {"bucket": pa.array(np.append(held, held[0] if len(held) else 0).astype(np.int64))}
        for name, kind in FIELDS.items():
            values = np.concatenate([rest[name], known[name][:0] if name in ("key", "around") else known[name]])
            borders = np.append(begin, [len(rest[name]), len(values)]).astype(np.int32)
            columns[name] = pa.ListArray.from_arrays(pa.array(borders), pa.array(values.astype(np.int64 if kind == "long" else np.int32)))
        return pa.RecordBatch.from_pydict(columns)


def compare(rows: pa.Table, buckets: Buckets) -> pa.Table:
    """Strings of one bucket that repeat, and as ``open`` those that begin like others but stand among different text."""
    is_known = pc.equal(pc.list_value_length(rows["key"]), 0)
    flat = [{c: np.concatenate([np.zeros(0, np.int64), *(a.flatten().to_numpy() for a in part[c].chunks)]).astype(np.int64) for c in FIELDS}
            for part in (rows.filter(is_known), rows.filter(pc.invert(is_known)))]
    strings, again = repeats(flat[1])
    key = strings["key"]
    # What is around a key may be split over buckets; then it counts as different.
    differ = (np.diff(key) == 0) & (np.diff(strings["around"]) != 0)
    several = np.isin(key, key[1:][differ]) | buckets.is_split(key)
    found, left = in_runs(joined([take(strings, again), flat[0]], ["id", "mark", "start", "n"])), take(strings, ~again & several)
    out = {c: np.concatenate([found[c], left[c]]) for c in ("id", "mark", "start", "n")}
    return pa.table({"id": out["id"], **{c: out[c].astype(np.int32) for c in ("mark", "start", "n")}, "open": np.arange(len(out["id"])) >= len(found["id"])})


def in_stretches(parts: Iterator[Strings], buckets: Buckets) -> Iterator[pa.RecordBatch]:
    """Strings packed for the shuffle, about ``STRETCH`` at a time."""
    kept, size = [], 0
    for part in parts:
        kept.append(part)
        size += len(part["start"])
        if size >= STRETCH:
            yield buckets.pack(joined(kept, list(FIELDS)))
            kept, size = [], 0
    if size:
        yield buckets.pack(joined(kept, list(FIELDS)))


def named(strings: Strings, ids: np.ndarray, marks: np.ndarray) -> Strings:
    row = strings.pop("row")
    return strings | {"id": ids[row], "mark": marks[row]}


def cut(text: pa.Array, spans: pa.Array, least: int) -> list[pa.Array]:
    """Bytes, removed bytes, removed runs and what is left of each text, without the strings that begin in its spans."""
    data, offsets = utf8(text)
    found = spans.flatten()
    row = np.repeat(np.arange(len(text)), pc.fill_null(pc.list_value_length(spans), 0).to_numpy(zero_copy_only=False))
    start = offsets[row] + found.field("start").to_numpy(zero_copy_only=False)
    edges = np.bincount(start, minlength=len(data) + 1) - np.bincount(start + found.field("n").to_numpy(zero_copy_only=False) - 1 + least, minlength=len(data) + 1)
    gone = np.cumsum(edges)[:len(data)] > 0
    begins = gone & ~np.append(False, gone[:-1])[:len(gone)]
    begins[offsets[:-1][offsets[:-1] < len(data)]] = gone[offsets[:-1][offsets[:-1] < len(data)]]
    removed, runs = (np.diff(np.append(0, np.cumsum(f))[offsets]) for f in (gone, begins))
    size = np.diff(offsets)
    left = pa.array(np.append(0, np.cumsum(size - removed)).astype(np.int32))
    kept = pa.Array.from_buffers(pa.binary(), len(text), [None, left.buffers()[1], pa.py_buffer(data[~gone])])
    return [pa.array(size), pa.array(removed), pa.array(runs), kept]


def sampled_buckets(texts: DataFrame, keys: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Buckets:
    """Buckets for about ``BUCKET_BYTES`` of text each, split at quantiles of the keys of sampled texts."""
    rows, size = texts.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    needed = max(1, -(-size // BUCKET_BYTES))
    ranges = min(needed, RANGES)
    if ranges == 1:
        return Buckets([], 1)
    sample = texts.sample(min(1.0, SAMPLED_TEXTS * ranges / rows), 1).mapInArrow(keys, "key long")
    splitters = sample.agg(F.percentile_approx("key", [k / ranges for k in range(1, ranges)], 20 * ranges)).first()[0]
    return Buckets(splitters or [], -(-needed // ranges))


def remove_repeats(docs: DataFrame, least: int = LEAST_BYTES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove from each text every byte of a string of ``least`` bytes that also begins earlier.

    Earlier is in a text with a smaller id, or further ahead in the same text.
    Strings are those of the texts as they are, in UTF-8, and don't reach from
    one text into the next. Returns per row: the id, ``n_bytes``, ``n_removed``,
    ``n_runs`` (removed runs, as long as they can be) and ``kept``, the other
    bytes. Ids are whole numbers; a null id comes after all others. Texts with
    one id are ordered by a hash, and equal ones are treated alike, not as
    repeats of each other. A null text counts as empty.
    """
    if least < SEED_BYTES:
        raise ValueError(f"repeats must have at least {SEED_BYTES} bytes")
    text = F.coalesce(text_column, F.lit(""))
    texts = docs.select(F.col(id_column).alias("row_id"), F.coalesce(F.col(id_column).cast("long"), F.lit(2 ** 63 - 1)).alias("id"), F.hash(text).alias("mark"), text.alias("text"))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Strings]:
        for batch in batches:
            for first, part in chunks(batch["text"]):
                ids, marks = (batch[c].slice(first, len(part)).to_numpy().astype(np.int64) for c in ("id", "mark"))
                if "strings" in batch.schema.names:
                    begin = batch["strings"].slice(first, len(part))
                    row, found = np.repeat(np.arange(len(part)), pc.list_value_length(begin).to_numpy()), begin.flatten()
                    yield named(single_strings(*utf8(part), row, found.field("start").to_numpy().astype(np.int64), found.field("n").to_numpy().astype(np.int64), least), ids, marks)
                else:
                    yield named(choose_suffixes(*utf8(part), least), ids, marks)

    buckets = sampled_buckets(texts, lambda batches: (pa.RecordBatch.from_arrays([pa.array(p["key"])], ["key"]) for p in parts(batches)))

    def decided(texts: DataFrame, buckets: Buckets) -> DataFrame:
        return texts.mapInArrow(lambda batches: in_stretches(parts(batches), buckets), BUCKETS).groupBy("bucket").applyInArrow(lambda rows: compare(rows, buckets), FOUND)

    def by_text(found: DataFrame, name: str) -> DataFrame:
        return found.groupBy("id", "mark").agg(F.collect_list(F.struct("start", "n")).alias(name)).hint("shuffle_hash")

    def cut_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in chunks(batch["text"]):
                yield pa.RecordBatch.from_arrays([batch["row_id"].slice(first, len(part)), *cut(part, batch["spans"].slice(first, len(part)), least)], ["id", "n_bytes", "n_removed", "n_runs", "kept"])

    found = stored(decided(texts, buckets), "repeated-text")
    left = found.where("open")
    strings = left.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    singles = decided(texts.join(by_text(left, "strings"), ["id", "mark"]), Buckets([], max(1, -(-strings // BUCKET_STRINGS))))
    spans = by_text(found.unionByName(singles).where("not open"), "spans")
    kind = docs.schema[id_column].dataType.simpleString()
    return texts.join(spans, ["id", "mark"], "left").mapInArrow(cut_all, f"id {kind}, n_bytes long, n_removed long, n_runs long, kept binary").withColumnRenamed("id", id_column)
