"""Finding and redacting personal data: strict formats, and boosted trees for what they miss.

Generous patterns propose spans that may overlap. Trees judge each by its
format and surroundings. They learn from the strict finds of the same corpus,
also as people write them otherwise (without a plus sign, with "(at)"),
against the proposals that no strict format confirms.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .trees import Forest, boost

KINDS = ("email", "ip", "card", "phone")
MORE_KINDS = ("written_email", "written_number")
PRECISION = 0.98
TRAINING_SPANS = 20_000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_NOT_DIGITS = re.compile("[^0-9]+")
_WRITTEN_EMAIL = re.compile(r"(?<![\w.+-])[\w.+-]{1,64} ?(?:@|[(\[]at[)\]]) ?[\w-]{1,63}(?: ?(?:\.|[(\[]dot[)\]]) ?[\w-]{1,63}){1,8}", re.A)
_WRITTEN_NUMBER = re.compile(r"(?<![\w+.-])[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){6,24}(?!\w)", re.A)
_CUES = re.compile(r"phone|tel|call|mobile|fax|card|visa|account|mail|contact|ssn|iban|passport", re.I)


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    twice = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (twice + sum(map(int, digits[-1::-2]))) % 10 == 0


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans (kind, start, end) in strict formats, leftmost and without overlap within each kind."""
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            done = domain.end()
            spans.append((0, start, done))
        at = text.find("@", at + 1)
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
                spans.append((1, *m.span()))
        for m in _CARD.finditer(text):
            if 13 <= len(m[0]) <= 37 and 13 <= len(digits := _NOT_DIGITS.sub("", m[0])) <= 19 and luhn(digits):
                spans.append((2, *m.span()))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 9 <= len(_NOT_DIGITS.sub("", m[0])) <= 15:
                    spans.append((3, *m.span()))
    return spans


class Finds:
    """Strict finds, to be looked up by place. Those of one kind come by start and don't overlap."""

    def __init__(self, spans: list[tuple[int, int, int]]):
        self.kinds = [([a for k, a, _ in spans if k == kind], [b for k, _, b in spans if k == kind]) for kind in range(len(KINDS))]

    def touching(self, start: int, end: int) -> tuple[int, int] | None:
        """The first find, by kind and start, that shares a character with ``start`` to ``end``."""
        for starts, ends in self.kinds:
            k = bisect_right(ends, start)
            if k < len(ends) and starts[k] < end:
                return starts[k], ends[k]
        return None


def proposals(text: str) -> list[tuple[int, int, int]]:
    """Spans (kind, start, end) that may be personal data; they may overlap each other."""
    spans = []
    if "@" in text or "(at)" in text or "[at]" in text:
        spans += [(0, *m.span()) for m in _WRITTEN_EMAIL.finditer(text)]
    if _DIGIT.search(text):
        spans += [(1, *m.span()) for m in _WRITTEN_NUMBER.finditer(text)]
    return spans


def describe(text: str, kind: int, start: int, end: int) -> list[float]:
    """Format and context features of a span."""
    span = text[start:end]
    groups = [len(g) for g in _NOT_DIGITS.split(span) if g]
    digits = _NOT_DIGITS.sub("", span)
    before = text[max(0, start - 30):start]
    return [kind, len(span), len(digits), len(groups), groups[0] if groups else 0, groups[-1] if groups else 0, max(groups, default=0),
            span.count("("), span.count("-"), span.count("."), span.count(" "), span.count("/"), "@" in span, 13 <= len(digits) <= 19 and luhn(digits),
            bool(_CUES.search(before)), bool(_DIGIT.search(before)), "@" in before or "@" in text[end:end + 30], before[-1:].isspace() or not before]


def rewrite(span: str) -> str:
    """A strict find as people also write it."""
    return span.replace("@", " (at) ") if "@" in span else span.lstrip("+").removeprefix("1 ")


@dataclass(frozen=True)
class Model:
    """Trees and the least probability at which a proposal counts; None adds nothing to the strict finds."""

    forest: Forest | None
    threshold: float = 1.0


def all_spans(text: str, model: Model) -> list[tuple[str, int, int]]:
    """Strict finds by kind and start, then the accepted proposals that touch none of them."""
    found = strict_spans(text)
    spans = [(KINDS[k], a, b) for k, a, b in found]
    if model.forest is not None:
        finds = Finds(found)
        rest = [p for p in proposals(text) if not finds.touching(p[1], p[2])]
        if rest:
            good = model.forest.probabilities(np.array([describe(text, *p) for p in rest], float)) >= model.threshold
            spans += [(MORE_KINDS[k], a, b) for (k, a, b), g in zip(rest, good) if g]
    return spans


def fit(docs: DataFrame, text_column: str = "text", most: int = TRAINING_SPANS) -> Model:
    """Fit the trees on at most ``most`` proposals of the texts, those that hash lowest.

    A quarter of them sets the threshold: the least at which ``PRECISION`` of
    the accepted ones are right. Without both kinds of examples no tree is used.
    """
    width = len(describe("", 0, 0, 0))

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, good = [], []
            for text in batch.column(0):
                text = text.as_py() or ""
                spans = proposals(text)
                finds = Finds(strict_spans(text) if spans else [])
                for kind, start, end in spans:
                    sure = finds.touching(start, end)
                    rows.append(describe(text, kind, start, end))
                    good.append(sure is not None)
                    if sure:
                        other = text[max(0, sure[0] - 40):sure[0]] + (changed := rewrite(text[sure[0]:sure[1]])) + text[sure[1]:sure[1] + 40]
                        at = min(40, sure[0])
                        rows.append(describe(other, kind, at, at + len(changed)))
                        good.append(True)
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), pa.array(good, pa.bool_())], names=["x", "good"])

    found = docs.select(text_column).mapInArrow(examples, "x array<double>, good boolean")
    sample = found.orderBy(F.xxhash64("x", "good"), "x").limit(most).toPandas()
    if sample["good"].nunique() < 2:
        return Model(None)
    x, y = np.array(sample["x"].tolist()).reshape(-1, width), sample["good"].to_numpy(float)
    check = np.arange(len(y)) % 4 == 3
    if len(set(y[~check])) < 2 or not y[check].any():
        return Model(None)
    forest = boost(x[~check], y[~check])
    p = forest.probabilities(x[check])
    order = np.argsort(-p, kind="stable")
    precise = np.cumsum(y[check][order]) / np.arange(1, len(order) + 1) >= PRECISION
    return Model(forest, max(0.5, float(p[order][precise].min()))) if precise.any() else Model(None)


def find_personal_data(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All personal data in every text, as ``spans``: an array of (kind, start, end) in characters.

    Strict kinds come in the order of ``KINDS``, each by start, then what the
    model adds. A null text counts as empty and has no spans. Rows with equal
    or null ids stay apart; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [[{"kind": k, "start": a, "end": b} for k, a, b in all_spans(t.as_py() or "", shared.value)] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], names=["id", "spans"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(run, f"id {kind}, spans array<struct<kind:string,start:long,end:long>>").withColumnRenamed("id", id_column)


def redact(text: str, model: Model) -> str:
    """``text`` with each stretch of personal data replaced by its kind in brackets."""
    spans = sorted(all_spans(text, model), key=lambda s: (s[1], -s[2]))
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def redacted(model: Model, text: Column, session) -> Column:
    """Column of redacted texts; null stays null."""
    shared = session.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def run(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: t if t is None else redact(t, shared.value))

    return run(text)
