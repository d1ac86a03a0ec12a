"""Byte-level BPE by speculation: greedy longest matches, checked pair by pair, merged exactly only where a check fails.

A sequence of tokens is what BPE gives if and only if BPE would merge no pair
across any of its inner borders, so checking each adjacent pair is enough.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from .texts import chunks, prefix_hashes, range_hashes

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same split for texts of Latin characters only, where it needs no Unicode properties and runs faster.
_LATIN_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?[0-9]+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"
_NOT_LATIN = re.compile("[^\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-ɏ]")
_NEVER = np.int64(1) << 40
CACHED_WORDS = 400_000
CACHED_LENGTH = 64
# Words of at most so many bytes are encoded side by side.
TOGETHER = 32


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: visible ones for themselves, the rest from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(others)}


class Encoder:
    """Encodes words to token ids by the vocabulary and merges of a tokenizer file's text.

    ``form`` turns the ids of a word into what callers collect for it (digits,
    packed integers, ...); it is computed once for each word that repeats.
    """

    def __init__(self, tokenizer_json: str, form: Callable[[list[int]], object] = tuple):
        spec = json.loads(tokenizer_json)
        model, split = spec["model"], spec["pre_tokenizer"]
        if model["type"] != "BPE" or split["type"] != "ByteLevel" or split["add_prefix_space"] or spec["normalizer"]:
            raise ValueError("a byte-level BPE tokenizer without normalizer or prefix space is needed")
        byte_of = byte_alphabet()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = {bytes(byte_of[c] for c in t): i for t, i in model["vocab"].items() if t not in self.special}
        self.token_bytes = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.longest = max(map(len, self.ids))
        size = max(self.token_bytes) + 1
        # For a token made by a merge: when it is made, and of what. Single bytes come first, at time -1.
        self.made, self.left, self.right = (np.full(size, -1, np.int64) for _ in range(3))
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        ids = model["vocab"]
        for time, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            whole = ids[a + b]
            self.merges[ids[a], ids[b]] = time, whole
            if self.made[whole] < 0:
                self.made[whole], self.left[whole], self.right[whole] = time, ids[a], ids[b]
        keys = np.array([a * size + b for a, b in self.merges] or [-1], np.int64)
        order = np.argsort(keys)
        self.pair_keys = keys[order]
        self.pair_times, self.pair_wholes = np.array(list(self.merges.values()) or [(0, 0)], np.int64)[order].T.copy()
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)])
        tokens = list(self.ids)
        ends = np.cumsum([len(t) for t in tokens])
        keys = range_hashes(prefix_hashes(np.frombuffer(b"".join(tokens), np.uint8)), np.concatenate(([0], ends[:-1])), ends)
        order = np.argsort(keys)
        self.token_keys, self.key_ids = keys[order], np.array(list(self.ids.values()))[order]
        # The first 20 bits of a hash give the slot of its first token; more tokens may share a crowded slot.
        slots, first, count = np.unique(self.token_keys >> np.uint64(44), return_index=True, return_counts=True)
        self.token_slots, self.crowded = np.zeros(1 << 20, np.int64), np.zeros(1 << 20, bool)
        self.token_slots[slots], self.crowded[slots[count > 1]] = first, True
        self.size, self.form = size, form
        self.cache: dict[str, object] = {}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def merge_time(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """When BPE would merge each pair; never for pairs without a merge."""
        at, same = self.find_pair(a, b)
        return np.where(same, self.pair_times[at], _NEVER)

    def whole_of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return self.pair_wholes[self.find_pair(a, b)[0]]

    def find_pair(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = a * self.size + b
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return at, self.pair_keys[at] == keys

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether BPE leaves each pair of tokens apart, by undoing merges beside their border, latest first."""
        keys, back = np.unique(a * self.size + b, return_inverse=True)
        a, b = keys // self.size, keys % self.size
        good = np.ones(len(keys), bool)
        limit = np.full(len(keys), _NEVER)
        open_ = np.arange(len(keys))
        while len(open_):
            crossing = self.merge_time(a, b) < limit
            good[open_[crossing]] = False
            made_a, made_b = self.made[a], self.made[b]
            keep = ~crossing & ((made_a >= 0) | (made_b >= 0))
            open_, a, b, made_a, made_b = open_[keep], a[keep], b[keep], made_a[keep], made_b[keep]
            undo_a = made_a > made_b
            # At equal times BPE merges from the left, so a merge across the border precedes one right of it.
            limit = np.where(undo_a, made_a, made_b + 1)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return good[back]

    def longest_matches(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Greedy longest matches for all byte ranges at once: the tokens in order and the range of each."""
        sums = prefix_hashes(data)
        found, owners, at, of = [], [], start.copy(), np.arange(len(start))
        while len(of):
            token = np.full(len(of), -1, np.int64)
            size = np.zeros(len(of), np.int64)
            open_ = np.arange(len(of))
            for length in range(1, self.longest + 1):
                open_ = open_[at[open_] + length <= end[of[open_]]]
                if not len(open_):
                    break
                keys = range_hashes(sums, at[open_], at[open_] + length)
                slot = self.token_slots[keys >> np.uint64(44)]
                hit = np.flatnonzero(self.token_keys[slot] == keys)
                again = np.flatnonzero((self.token_keys[slot] != keys) & self.crowded[keys >> np.uint64(44)])
                if len(again):
                    where = np.minimum(np.searchsorted(self.token_keys, keys[again]), len(self.token_keys) - 1)
                    same = self.token_keys[where] == keys[again]
                    token[open_[again[same]]], size[open_[again[same]]] = self.key_ids[where[same]], length
                token[open_[hit]], size[open_[hit]] = self.key_ids[slot[hit]], length
            found.append(token)
            owners.append(of)
            at = at + size
            left = at < end[of]
            at, of = at[left], of[left]
        owner = np.concatenate(owners) if owners else np.zeros(0, np.int64)
        order = np.argsort(owner, kind="stable")
        return (np.concatenate(found) if found else owner)[order], owner[order]

    def merge_together(self, words: list[bytes]) -> list[list[int]]:
        """Exact merging of many short words, one merge in each word at a time."""
        n, width = len(words), max(map(len, words))
        sizes = np.array([len(w) for w in words])
        grid = np.full((n, width + 1), -1, np.int64)
        grid[np.arange(width + 1) < sizes[:, None]] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        times = np.full((n, width), _NEVER)
        inner = grid[:, 1:] >= 0
        times[inner] = self.merge_time(grid[:, :-1][inner], grid[:, 1:][inner])
        out: list = [None] * n
        rows = np.arange(n)
        columns = np.arange(width + 1)
        while len(rows):
            at = times.argmin(1)
            k = np.arange(len(rows))
            done = times[k, at] == _NEVER
            for r, tokens in zip(rows[done].tolist(), grid[done].tolist()):
                out[r] = tokens[:tokens.index(-1)]
            rows, grid, times, at = rows[~done], grid[~done], times[~done], at[~done]
            if not len(rows):
                break
            k = np.arange(len(rows))
            whole = self.whole_of(grid[k, at], grid[k, at + 1])
            move = columns[None, :-1] > at[:, None]
            grid[:, :-1] = np.where(move, grid[:, 1:], grid[:, :-1])
            times[:, :-1] = np.where(move[:, :-1], times[:, 1:], times[:, :-1])
            grid[:, -1], times[:, -1] = -1, _NEVER
            grid[k, at] = whole
            after = grid[k, at + 1]
            times[k, at] = np.where(after >= 0, self.merge_time(whole, after), _NEVER)
            inside = np.flatnonzero(at > 0)
            times[inside, at[inside] - 1] = self.merge_time(grid[inside, at[inside] - 1], whole[inside])
        return out

    def merge_exactly(self, word: bytes) -> list[int]:
        """Merge pairs in the order of the merges, leftmost first, in n log n steps."""
        tokens: list[int] = [self.ids[word[k:k + 1]] for k in range(len(word))]
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        merges = self.merges
        heap = [(*merges[p], k, *p) for k, p in enumerate(zip(tokens, tokens[1:])) if p in merges]
        heapq.heapify(heap)
        while heap:
            _, whole, k, a, b = heapq.heappop(heap)
            nxt = after[k]
            if tokens[k] != a or nxt >= len(tokens) or tokens[nxt] != b:
                continue
            tokens[k], tokens[nxt] = whole, -1
            after[k] = after[nxt]
            if after[k] < len(tokens):
                before[after[k]] = k
                if (p := (whole, tokens[after[k]])) in merges:
                    heapq.heappush(heap, (*merges[p], k, *p))
            if before[k] >= 0 and (p := (tokens[before[k]], whole)) in merges:
                heapq.heappush(heap, (*merges[p], before[k], *p))
        return [t for t in tokens if t >= 0]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Token ids of each word: speculate for all, verify all pairs at once, repair the failing words."""
        raw = [w.encode() for w in words]
        tokens = [[] if len(w) <= TOGETHER else self.encode_long(w) for w in raw]
        places = [k for k, w in enumerate(raw) if len(w) <= TOGETHER]
        if not places:
            return tokens
        raw = [raw[k] for k in places]
        ends = np.cumsum([len(w) for w in raw])
        flat, owner = self.longest_matches(np.frombuffer(b"".join(raw), np.uint8), np.concatenate(([0], ends[:-1])), ends)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        bad = np.unique(owner[inner[~self.compatible(flat[inner], flat[inner + 1])]]).tolist()
        ids, cuts = flat.tolist(), np.searchsorted(owner, np.arange(len(raw) + 1)).tolist()
        for k, a, b in zip(places, cuts, cuts[1:]):
            tokens[k] = ids[a:b]
        for most in (8, 16, TOGETHER):
            some = [k for k in bad if most // 2 < len(raw[k]) <= most or len(raw[k]) <= most == 8]
            for k, exact in zip(some, self.merge_together([raw[k] for k in some]) if some else ()):
                tokens[places[k]] = exact
        return tokens

    def encode_long(self, word: bytes) -> list[int]:
        """The same for one long word, whose many steps would hold up the others."""
        tokens, at = [], 0
        while at < len(word):
            end = min(len(word), at + self.longest)
            while (token := self.ids.get(word[at:end])) is None:
                end -= 1
            tokens.append(token)
            at = end
        flat = np.array(tokens)
        return tokens if self.compatible(flat[:-1], flat[1:]).all() else self.merge_exactly(word)

    def split(self, text: str) -> list[str]:
        """The pieces within which merges may happen."""
        return (_unicode_words if _NOT_LATIN.search(text) else _latin_words)(text)

    def encode(self, texts: Iterable[str]) -> Iterator[list]:
        """For each text the formed ids of its words; special tokens written out in a text count as such."""
        split = [self.pieces(t) for t in texts]
        new = list({w for ws in split for w in ws}.difference(self.cache))
        if len(self.cache) + len(new) > CACHED_WORDS:
            self.cache.clear()
            new = list({w for ws in split for w in ws})
        found = dict(zip(new, map(self.form, self.encode_words(new))))
        self.cache.update((w, v) for w, v in found.items() if len(w) <= CACHED_LENGTH)
        for t, i in self.special.items():
            found[t] = self.cache[t] = self.form([i])
        known = self.cache if len(self.cache) >= len(found) and all(len(w) <= CACHED_LENGTH for w in new) else {**self.cache, **found}
        for words in split:
            yield list(map(known.__getitem__, words))

    def pieces(self, text: str) -> list[str]:
        if self.split_special is None or not self.split_special.search(text):
            return self.split(text)
        return [w for part in self.split_special.split(text) for w in ([part] if part in self.special else self.split(part))]


_unicode_words = regex.compile(SPLIT).findall
_latin_words = re.compile(_LATIN_SPLIT).findall


def decimal_and_bytes(encoder: Encoder, ids: list[int]) -> tuple[bytes, bytes]:
    """The ids in decimal, each with a comma after it, and the bytes that they decode to."""
    return b"".join(b"%d," % i for i in ids), b"".join(map(encoder.token_bytes.__getitem__, ids))


@lru_cache(2)
def round_trip_encoder(tokenizer_json: str) -> Encoder:
    encoder = Encoder(tokenizer_json)
    encoder.form = lambda ids: decimal_and_bytes(encoder, ids)
    return encoder


def encode_and_decode(docs: DataFrame, tokenizer_json: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text and decode it again.

    Returns per row: the id, ``n_tokens``, ``ids`` (decimal, joined by commas)
    and ``decoded`` text. A null text counts as empty and has no tokens. Rows
    with equal or null ids stay apart; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = round_trip_encoder(shared.value)
        for batch in batches:
            for first, texts in chunks(batch.column(1)):
                ids, decoded, counts = [], [], []
                for words in encoder.encode(texts.to_pylist()):
                    digits = b"".join([w[0] for w in words])
                    counts.append(digits.count(b","))
                    ids.append(digits[:-1].decode())
                    decoded.append(b"".join([w[1] for w in words]).decode("utf-8", "replace"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                    names=["id", "n_tokens", "ids", "decoded"])

    kind = docs.schema[id_column].dataType.simpleString()
    out = docs.select(id_column, text_column).mapInArrow(run, f"id {kind}, n_tokens long, ids string, decoded string")
    return out.withColumnRenamed("id", id_column)
