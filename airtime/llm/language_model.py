"""Scoring texts with a language model that mixes the bit predictions of several contexts.

Each byte is predicted bit by bit, along a prefix code in which frequent bytes
take few bits. Contexts (the last two bytes, the last three, the word so far)
each predict a bit from how often it was set after them in the training texts.
Their log odds are added with weights, which are chosen by the bit's place in
the code. The weights that a text starts with are learnt from all bytes of the
training texts; in each text they are refined every few bytes as it is read.
What follows each context is counted for every context there is, in slices of
their hashes. Word frequencies, which give a plain score to compare with, come
from the same counts: a word occurs as often as white space or an end follows
its letters.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import work_dir
from .texts import LOWER, SPACE, chunks, mix, powers, prefix_hashes, utf8

CONTEXTS = 3
END = 255
# Weights change after every so many bytes of a text.
STEP = 32
RATE = 0.02
GATES = 12
# Contexts are looked up once for each stretch of text of about this size.
STRETCH_BYTES = 4 << 20
# Texts are worked on in parts of about this size, which bounds the memory of a task.
PART_BYTES = 1 << 19
# Contexts are counted in slices of their hashes, one for about so many texts.
SLICE_TEXTS = 2000
# Set in a pair whose context is the beginning of a word, one letter at least.
IN_WORD = np.uint64(256)
PREVIOUS = np.uint64(0xC2B2AE3D27D4EB4F)
STOPS = SPACE | (np.arange(256) == END)
# Word contexts of the first letters of words.
NO_LETTERS = mix(np.flatnonzero(STOPS).astype(np.uint64) * PREVIOUS) >> np.uint64(8)
# A stored stretch is a row of several megabytes, so each is to be read alone.
ROW_GROUPS = {"parquet.block.row.count.limit": 1, "compression": "none"}


def pack(values: np.ndarray) -> bytes:
    """Numbers compressed, all their lowest bytes first."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes, kind: type) -> np.ndarray:
    """What ``pack`` was given."""
    n, width = int.from_bytes(packed[:8], "little"), np.dtype(kind).itemsize
    if not n:
        return np.zeros(0, kind)
    planes = np.frombuffer(pa.decompress(packed[8:], n * width, "zstd", asbytes=True), np.uint8).reshape(width, n)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def with_ends(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case bytes of all texts, each followed by an end that no text contains, and their offsets."""
    data, offsets = utf8(texts)
    rows = np.arange(len(texts))
    out = np.full(len(data) + len(texts), END, np.uint8)
    out[np.arange(len(data)) + np.repeat(rows, np.diff(offsets))] = LOWER[data]
    return out, offsets + np.append(rows, len(texts))


def followed(data: np.ndarray) -> list[np.ndarray]:
    """For each kind of context, that of each byte above the byte itself in the lowest 8 bits. An end starts all anew."""
    wide = np.concatenate([np.full(3, END, np.uint32), data[:-1].astype(np.uint32)])
    one, two, three = (wide[k:k + len(data)] for k in (2, 1, 0))
    two = np.where(one == END, np.uint32(END), two)
    three = np.where(two == END, np.uint32(END), three)
    stops = STOPS[data]
    start = np.maximum.accumulate(np.where(np.concatenate(([True], stops[:-1])), np.arange(len(data)), 0))
    sums, (_, down) = prefix_hashes(data), powers(len(data))
    word = mix((sums[:-1] - sums[start]) * down[start] + one * PREVIOUS)
    pair = two << np.uint32(16) | one << np.uint32(8) | data
    return [pair, three << np.uint32(24) | pair, word & ~np.uint64(255) | data]


def distinct(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]:
    """The different pairs of a context and its next byte in ascending order, where each byte's pairs are among them, the bytes and their offsets."""
    parts = [with_ends(t) for _, t in chunks(texts, PART_BYTES)]
    sizes = np.concatenate([np.diff(offsets) for _, offsets in parts])
    found = [followed(data) for data, _ in parts]
    values, places = [], []
    for kind in range(CONTEXTS):
        coded = pa.array(np.concatenate([f[kind] for f in found])).dictionary_encode()
        pairs = coded.dictionary.to_numpy().astype(np.uint64)
        places.append(coded.indices.to_numpy() + np.int32(sum(map(len, values))))
        context, byte = pairs >> np.uint64(8), pairs & np.uint64(255)
        in_word = IN_WORD * (~np.isin(context, NO_LETTERS) if kind == CONTEXTS - 1 else np.uint64(0))
        values.append(mix(context + np.uint64(kind << 60)) & ~np.uint64(511) | in_word | byte)
    pairs = np.concatenate(values)
    order = np.argsort(pairs)
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order), dtype=np.int32)
    return pairs[order], [rank[p] for p in places], np.concatenate([data for data, _ in parts]), np.concatenate(([0], np.cumsum(sizes)))


def prefix_code(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Huffman's code: the bits of each byte, from the highest down, and their number. Rare bytes have many."""
    heap = [(int(c) * 256 + 1, k, (k,)) for k, c in enumerate(counts)]
    heapq.heapify(heap)
    bits = [""] * len(counts)
    for node in range(len(counts) - 1):
        a, b = heapq.heappop(heap), heapq.heappop(heap)
        for bit, (_, _, members) in zip("01", (a, b)):
            for k in members:
                bits[k] = bit + bits[k]
        heapq.heappush(heap, (a[0] + b[0], 256 + node, a[2] + b[2]))
    return np.array([int(b.ljust(64, "0"), 2) for b in bits], np.uint64), np.array([len(b) for b in bits])


def ends_word(pairs: np.ndarray) -> np.ndarray:
    """Whether a pair is that of a whole word and what follows it."""
    return STOPS[(pairs & np.uint64(255)).astype(np.int64)] & (pairs & IN_WORD > 0)


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, end to end."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def path_counts(pairs: np.ndarray, counts: np.ndarray, code: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ascending pairs of context and byte, how often the context was followed by a byte whose code begins as this one's.

    One number for each beginning, from none to all bits, and where each pair's numbers start.
    """
    byte = (pairs & np.uint64(255)).astype(np.int64)
    context = np.cumsum(np.concatenate(([0], np.diff(pairs >> np.uint64(8)) != 0))) if len(pairs) else np.zeros(0, np.int64)
    places = np.argsort(code).argsort()
    rows = np.argsort(context << 8 | places[byte])
    starts = np.concatenate(([0], np.cumsum(lengths[byte] + 1)))
    out = np.zeros(starts[-1], np.int64)
    depth = 0
    while len(rows := rows[lengths[byte[rows]] >= depth]):
        begins = code[byte[rows]] >> np.uint64(64 - depth) if depth else np.zeros(len(rows), np.uint64)
        run = np.cumsum(np.concatenate(([0], (np.diff(context[rows]) != 0) | (begins[1:] != begins[:-1]))))
        out[starts[rows] + depth] = np.bincount(run, counts[rows]).astype(np.int64)[run]
        depth += 1
    return out, starts


def log_odds(paths: np.ndarray, own: int = 0) -> np.ndarray:
    """Log odds of each bit of a path against its opposite, by its counts less ``own``. A path's last place means nothing."""
    on = np.append(paths[1:], 0)
    return np.log((np.maximum(on - own, 0) + 0.3) / (np.maximum(paths - on, 0) + 0.3)).astype(np.float32)


def learn_weights(inputs: np.ndarray, gate: np.ndarray, times: np.ndarray | int = 1) -> np.ndarray:
    """For each gate, the curvature of the loss at its best weights, and its product with them.

    Each bit counts as often as ``times`` says.
    Sums of these over several sets of texts give the best weights for all.
    """
    out, times = np.zeros((GATES, CONTEXTS, CONTEXTS + 1)), np.broadcast_to(times, gate.shape)
    for g in range(GATES):
        x, n = inputs[:, gate == g], times[gate == g]
        weights = np.full(CONTEXTS, 1 / CONTEXTS)
        for _ in range(6):
            wrong = 1 / (1 + np.exp(np.clip(sum(np.float32(w) * i for w, i in zip(weights, x)), -20, 20)))
            curve = np.einsum("ik,jk->ij", x * (n * wrong * (1 - wrong)), x).astype(float)
            weights = weights + np.linalg.solve(curve + np.eye(CONTEXTS), np.einsum("ik,k->i", x, n * wrong) - (weights - 1 / CONTEXTS))
        out[g] = np.column_stack([curve, curve @ weights])
    return out


def mixed_scores(data: np.ndarray, offsets: np.ndarray, starts: list[np.ndarray], odds: np.ndarray, lengths: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Natural log probability of each text, its end included.

    ``starts`` has for each context where the log odds of each byte's bits begin.
    All texts are read side by side, the longest first, in steps of ``STEP`` bytes.
    """
    size = np.diff(offsets)
    texts = np.argsort(-size, kind="stable")
    steps = -(-size[texts] // STEP)
    active = np.searchsorted(-steps, -np.arange(steps[0]), "left")
    row = spans(np.zeros(len(active), np.int64), active)
    step = np.repeat(np.arange(len(active)), active)
    count = np.minimum(size[texts[row]] - step * STEP, STEP)
    at = spans(offsets[texts[row]] + step * STEP, count)
    bits = lengths[data[at]]
    byte = np.repeat(np.arange(len(at), dtype=np.int32), bits)
    depth = np.arange(len(byte), dtype=np.int32) - (np.cumsum(bits) - bits).astype(np.int32)[byte]
    text = np.repeat(row.astype(np.int32), count)[byte]
    group = text * np.int32(GATES) + np.minimum(depth, np.int32(GATES - 1))
    inputs = [odds[s[at][byte] + depth] for s in starts]
    ends = np.cumsum(np.add.reduceat(np.add.reduceat(bits, np.cumsum(count) - count), np.cumsum(active) - active))
    weights = [np.tile(first[:, k].astype(np.float32), len(texts)) for k in range(CONTEXTS)]
    against = np.empty(len(group), np.float32)
    begin = 0
    for end, rows in zip(ends.tolist(), (active * GATES).tolist()):
        here, x = group[begin:end], [i[begin:end] for i in inputs]
        mixed = sum(i * w.take(here) for i, w in zip(x, weights))
        # How surely the other bit was expected; the bit's log probability follows from it.
        other = against[begin:end] = np.exp(-np.clip(mixed, -20, 20))
        error = other / (1 + other) * RATE
        for i, w in zip(x, weights):
            w[:rows] += np.bincount(here, error * i, rows)
        begin = end
    total = np.zeros(len(texts))
    total[texts] = -np.bincount(text, np.log1p(against), len(texts))
    return total


def score_texts(docs: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score all texts with models learnt from those where ``learn`` is true.

    Returns per row: the id, ``learnt`` (``learn`` itself), ``n_tokens`` (words
    and one end), ``n_known`` of them that the training texts have,
    ``train_tokens``, ``base_score`` (log10 probability by word frequencies,
    one added to each), ``score`` (the mixed model's log10 probability) and
    ``bits_per_byte``. A null text counts as empty. Rows with equal or null
    ids stay apart; other columns are not read. Without training texts all
    words are unknown and all bytes alike.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    slices = max(8, -(-docs.count() // SLICE_TEXTS))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stretches of texts, compressed, and how often their training texts have each byte."""
        stretch = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, texts in chunks(batch.column(1), STRETCH_BYTES):
                part = batch.slice(first, len(texts))
                train = part.column(2).to_numpy(zero_copy_only=False).astype(bool)
                data, offsets = utf8(texts)
                seen = np.bincount(LOWER[data[np.repeat(train, np.diff(offsets))]], minlength=256)
                seen[END] = train.sum()
                about = pa.StructArray.from_arrays([part.column(0), pa.array(train), pa.array(np.diff(offsets))], names=["id", "learnt", "bytes"])
                yield pa.RecordBatch.from_arrays([pa.array([stretch]), pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), about),
                                                  pa.array([pack(data)], pa.binary()), pa.array([seen], pa.list_(pa.int64()))], names=["stretch", "about", "texts", "seen"])
                stretch += 1

    def restored(row: dict) -> tuple[pa.StructArray, pa.Array]:
        """What is known of the texts of a stored stretch, and the texts."""
        about = row["about"].values
        offsets = np.concatenate(([0], np.cumsum(about.field("bytes").to_numpy()))).astype(np.int32)
        return about, pa.StringArray.from_buffers(len(about), pa.py_buffer(offsets), pa.py_buffer(unpack(row["texts"].as_py(), np.uint8)))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return (dict(zip(batch.schema.names, (c[k] for c in batch.columns))) for batch in batches for k in range(len(batch)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The different pairs of a context and its next byte in each stretch, by slice of their hashes, with their count in training texts."""
        for row in rows(batches):
            about, texts = restored(row)
            pairs, places, _, offsets = distinct(texts)
            learnt = np.repeat(about.field("learnt").to_numpy(zero_copy_only=False), np.diff(offsets))
            follows = sum(np.bincount(p[learnt], minlength=len(pairs)) for p in places).astype(np.int32)
            # Slices are ranges of hashes, so that sorted pairs lie in them one after another.
            number = ((pairs >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)).astype(np.int64)
            held, begin = np.unique(number, return_index=True)
            parts = [slice(a, b) for a, b in zip(begin, [*begin[1:], len(pairs)])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(held), row["stretch"].as_py())), pa.array(held), pa.array([pack(np.diff(pairs[p], prepend=np.uint64(0))) for p in parts], pa.binary()),
                 pa.array([pack(follows[p]) for p in parts], pa.binary())], names=["stretch", "slice", "pairs", "n"])

    def count(group: pa.Table) -> pa.Table:
        """For each pair of one slice the counts along its byte's code over all stretches, and for each that ends a word the word's count.

        The slice's numbers of words and of different ones go with its first row.
        """
        found = [np.cumsum(unpack(p, np.uint64)) for p in group["pairs"].to_pylist()]
        values, place = np.unique(np.concatenate(found), return_inverse=True)
        n = np.bincount(place, np.concatenate([unpack(p, np.int32) for p in group["n"].to_pylist()]), len(values)).astype(np.int64)
        paths, starts = path_counts(values, n, code, lengths)
        ends = ends_word(values)
        _, word = np.unique(values[ends] >> np.uint64(8), return_inverse=True)
        total, count_of = np.bincount(word, n[ends]).astype(np.int64), np.zeros(len(values), np.int32)
        count_of[ends] = total[word]
        here = np.split(place, np.cumsum([len(f) for f in found])[:-1])
        first = np.arange(len(found)) == 0
        return pa.Table.from_arrays(
            [group["stretch"], group["slice"], pa.array([pack(paths[spans(starts[p], np.diff(starts)[p])].astype(np.int32)) for p in here], pa.binary()),
             pa.array([pack(count_of[p[ends[p]]]) for p in here], pa.binary()), pa.array(first * total.sum()), pa.array(first * (total > 0).sum())],
            names=["stretch", "slice", "paths", "words", "tokens", "different"])

    def bring(stretch: pa.Table, counts: pa.Table) -> pa.Table:
        """A stretch with all counts that its texts need, and what its training texts say of the first weights.

        A byte's own occurrence does not count towards its prediction. Bytes with the same contexts are worked on as one.
        """
        counts = counts.sort_by("slice")
        paths, words = (np.concatenate([unpack(p, np.int32) for p in counts[c].to_pylist()]) for c in ("paths", "words"))
        about, texts = restored({c: stretch[c][0] for c in ("about", "texts")})
        pairs, places, _, offsets = distinct(texts)
        learnt = np.repeat(about.field("learnt").to_numpy(zero_copy_only=False), np.diff(offsets))
        # The shortest context follows from the next one.
        alike = pa.array(places[1][learnt].astype(np.int64) << 32 | places[2][learnt]).dictionary_encode()
        one = np.zeros(len(alike.dictionary), np.int64)
        one[alike.indices.to_numpy()] = np.flatnonzero(learnt)
        size = lengths[(pairs & np.uint64(255)).astype(np.int64)] + 1
        starts, bits = np.cumsum(size) - size, size[places[0][one]] - 1
        depth, odds = spans(np.zeros(len(bits), np.int64), bits), log_odds(paths, own=1)
        times = np.repeat(np.bincount(alike.indices.to_numpy(), minlength=len(one)), bits).astype(np.float32)
        sums = learn_weights(np.array([odds[np.repeat(starts[p[one]], bits) + depth] for p in places]), np.minimum(depth, GATES - 1), times)
        return pa.Table.from_arrays(
            [stretch["about"], stretch["texts"], pa.array([pack(paths)], pa.binary()), pa.array([pack(words)], pa.binary()), pa.array([sums.ravel()], pa.list_(pa.float64())),
             pa.array([sum(counts["tokens"].to_pylist())]), pa.array([sum(counts["different"].to_pylist())])],
            names=["about", "texts", "paths", "words", "sums", "tokens", "different"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Scores of the texts of each stretch."""
        for row in rows(batches):
            about, texts = restored(row)
            pairs, places, data, offsets = distinct(texts)
            size = lengths[(pairs & np.uint64(255)).astype(np.int64)] + 1
            starts, odds = (np.cumsum(size) - size).astype(np.int32), log_odds(unpack(row["paths"].as_py(), np.int32))
            mixed = []
            for k, part in chunks(texts, PART_BYTES):
                borders = offsets[k:k + len(part) + 1]
                here = slice(borders[0], borders[-1])
                mixed.append(mixed_scores(data[here], borders - borders[0], [starts[p[here]] for p in places], odds, lengths, first) / np.log(10))
            ends = ends_word(pairs)
            count_of = np.zeros(len(pairs), np.int64)
            count_of[ends] = unpack(row["words"].as_py(), np.int32)
            at = np.flatnonzero(ends[places[2]])
            times, text = count_of[places[2][at]], np.searchsorted(offsets, at, "right") - 1
            n, known = (np.bincount(t, minlength=len(texts)) for t in (text, text[times > 0]))
            yield pa.RecordBatch.from_arrays(
                [*(about.field(c) for c in ("id", "learnt", "bytes")), pa.array(n + 1), pa.array(known), pa.array(np.bincount(text, np.log10(times + 1.0), len(texts)).astype(float)),
                 pa.array(np.concatenate(mixed))], names=["id", "learnt", "bytes", "n_tokens", "known", "sums", "score"])

    about = f"about array<struct<id:{kind},learnt:boolean,bytes:long>>, texts binary"
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "language-model", uuid4().hex)
    docs.select(id_column, text_column, F.coalesce(learn, F.lit(False))).mapInArrow(read, f"stretch long, {about}, seen array<long>").write.options(**ROW_GROUPS).parquet(f"{folder}/texts")
    stretches = spark.read.parquet(f"{folder}/texts")
    counts = np.zeros(256, np.int64)
    for r in stretches.select(F.posexplode("seen")).groupBy("pos").agg(F.sum("col").alias("n")).collect():
        counts[r["pos"]] = r["n"]
    ends, (code, lengths) = int(counts[END]), prefix_code(counts)
    followers = (stretches.select("stretch", "about", "texts").mapInArrow(deal, "stretch long, slice long, pairs binary, n binary").groupBy("slice")
                 .applyInArrow(count, "stretch long, slice long, paths binary, words binary, tokens long, different long"))
    (stretches.select("stretch", "about", "texts").groupBy("stretch").cogroup(followers.groupBy("stretch"))
     .applyInArrow(bring, f"{about}, paths binary, words binary, sums array<double>, tokens long, different long").write.options(**ROW_GROUPS).parquet(f"{folder}/counted"))
    counted = spark.read.parquet(f"{folder}/counted")
    tokens, different = counted.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("different"), F.lit(0))).first()
    tokens, different = tokens + ends, different + (ends > 0)
    sums = np.zeros(GATES * CONTEXTS * (CONTEXTS + 1))
    for r in counted.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("value")).collect():
        sums[r["pos"]] = r["value"]
    sums = sums.reshape(GATES, CONTEXTS, CONTEXTS + 1)
    # Gates without evidence keep equal weights.
    first = np.array([np.linalg.solve(g[:, :CONTEXTS] + np.eye(CONTEXTS), g[:, CONTEXTS] + 1 / CONTEXTS) for g in sums])
    scored = counted.select("about", "texts", "paths", "words").mapInArrow(score, f"id {kind}, learnt boolean, bytes long, n_tokens long, known long, sums double, score double")
    return scored.select(
        F.col("id").alias(id_column), "learnt", "n_tokens", (F.col("known") + int(ends > 0)).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("sums") + float(np.log10(ends + 1)) - F.col("n_tokens") * float(np.log10(tokens + different + 1))).alias("base_score"),
        "score", (-F.col("score") * float(np.log2(10)) / F.greatest("bytes", F.lit(1))).alias("bits_per_byte"))
