"""Finding credentials in texts with one automaton for all rules.

Every text is read once, byte by byte. Where the automaton reports that a
match of some rule ends, a backward automaton of that rule finds its start and
a forward one its full length; text without matches costs nothing more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from .automaton import Automaton, compile_rules


@dataclass(frozen=True)
class Rule:
    """A kind of credential: what stands before the value, the value's pattern and its least length."""

    kind: str
    value: str
    least: int
    before: str = ""


def either_case(word: str) -> str:
    return "".join(f"[{c.upper()}{c.lower()}]" if c.isalpha() else c for c in word)


KEYWORDS = "|".join(map(either_case, ("password", "passwd", "secret", "token", "api_?key")))
BASE_RULES = (
    Rule("assign", "[A-Za-z0-9+/_.=-]+", 12, rf"({KEYWORDS})[\"']?\x20*[:=]\x20*[\"']?"),
    Rule("access", "AKIA[A-Z0-9]+", 18),
    Rule("hex", "[0-9a-f]{6,}", 16),
)
MORE_RULES = (
    Rule("private_key", "-----BEGIN ([A-Z]+ )*PRIVATE KEY-----", 27),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("code_host", "gh[oprsu]_[A-Za-z0-9]+", 40),
    Rule("chat", "xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("payment", "[rs]k_live_[A-Za-z0-9]+", 24),
    Rule("temporary_access", "ASIA[A-Z0-9]+", 18),
)


@lru_cache(4)
def automata(rules: tuple[Rule, ...]) -> tuple[Automaton, list[tuple[Automaton, Automaton, Automaton | None]]]:
    """All rules together, and for each rule its match backwards, forwards, and what stands before its value."""
    patterns = [r.before + r.value for r in rules]
    return compile_rules(patterns, True), [
        (compile_rules([p], False, True), compile_rules([p], False), compile_rules([r.before], False) if r.before else None)
        for p, r in zip(patterns, rules)]


def scan(data: bytes, rules: tuple[Rule, ...], compiled) -> list[tuple[int, int, int]]:
    """Byte spans (start, rule number, end) of all matches, leftmost and longest first within each rule."""
    together, single = compiled
    steps, accepting, state = together.steps, together.accepting, together.start
    ends = []
    for at, byte in enumerate(data, 1):
        state = steps[state + byte]
        if state >= accepting:
            ends.append((at, state))
    done = [0] * len(rules)
    spans = []
    # Parts of a view are not copied, however long the text is.
    view = memoryview(data)
    for at, state in ends:
        reported = together.reports[state >> 8]
        for k, rule in enumerate(rules):
            if reported >> k & 1 and at > done[k]:
                backwards, forwards, before = single[k]
                length = backwards.longest(view[done[k]:at][::-1])
                if not length:
                    continue
                start = at - length
                done[k] = end = start + forwards.longest(view[start:])
                if end - start - (before.longest(view[start:end]) if before else 0) >= rule.least:
                    spans.append((start, k, end))
    return sorted(spans)


def find_credentials(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All credentials in every text, as ``spans``: an array of (kind, start, end) in characters, by start and rule.

    Matches of one kind do not overlap; those of different kinds may. A null
    text counts as empty and has no spans. Rows with equal or null ids stay
    apart; other columns are not read.
    """
    names = [r.kind for r in rules]
    shared = docs.sparkSession.sparkContext.broadcast(automata(rules))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = shared.value
        for batch in batches:
            found = []
            for text in batch.column(1):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                spans = scan(data, rules, compiled)
                if spans and not data.isascii():
                    places = sorted({x for a, _, b in spans for x in (a, b)})
                    characters, at, count = {}, 0, 0
                    for place in places:
                        count += len(data[at:place].decode())
                        characters[place], at = count, place
                    spans = [(characters[a], k, characters[b]) for a, k, b in spans]
                found.append([{"kind": names[k], "start": a, "end": b} for a, k, b in spans])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], names=["id", "spans"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(run, f"id {kind}, spans array<struct<kind:string,start:long,end:long>>").withColumnRenamed("id", id_column)
