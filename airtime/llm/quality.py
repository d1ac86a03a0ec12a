"""A text quality classifier: naive Bayes weights within a linear support vector machine.

Features say which character trigrams a text has, and how many of its word
pairs are distinct. Each is scaled by the log
ratio of its frequency in good and bad texts, and a linear model with hinge
loss is fitted to them by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .texts import chunks, mix, utf8, word_hashes

FEATURE_BITS = 18
TRIGRAMS = 1 << FEATURE_BITS
WIDTH = FEATURE_BITS + 1
FEATURES = TRIGRAMS + 32
TRAINING_ROWS = 6000
# The least probability of being good at which a text is kept.
KEEP = 0.7
SMOOTHING = 1.0
COST = 1.0
PASSES = 15


@dataclass(frozen=True)
class Model:
    """Weights per feature and bias of the margin, and the line that turns margins into log odds."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -50, 50)))


def variety(texts: pa.Array) -> np.ndarray:
    """A feature for each text that tells its share of distinct word pairs, in sixteenths, apart for short texts."""
    words, starts = word_hashes(texts)
    row = np.repeat(np.arange(len(texts)), np.diff(starts))
    same = row[1:] == row[:-1]
    row = row[1:][same]
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])[same]
    distinct = np.unique(row.astype(np.uint64) << np.uint64(40) | pairs >> np.uint64(24)) >> np.uint64(40)
    total = np.bincount(row, minlength=len(texts))
    share = np.bincount(distinct.astype(np.int64), minlength=len(texts)) * 15 // np.maximum(total, 1)
    return np.where(total < 12, 16, 0) + share


def find_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text, end to end, and the row of each; a text's variety comes last."""
    data, offsets = utf8(texts)
    own = np.arange(len(texts)) << WIDTH | TRIGRAMS | variety(texts)
    if len(data) < 3:
        return own & (1 << WIDTH) - 1, own >> WIDTH
    wide = data.astype(np.uint32)
    code = (wide[:-2] << np.uint32(16) | wide[1:-1] << np.uint32(8) | wide[2:]) * np.uint32(2654435761) >> np.uint32(32 - FEATURE_BITS)
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
    same = row[:-2] == row[2:]
    keys = np.unique(np.concatenate([row[:-2][same] << WIDTH | code[same].astype(np.int64), own]))
    return keys & (1 << WIDTH) - 1, keys >> WIDTH


def sizes(features: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Value of each feature: those of one text's trigrams have length one together, as has its variety."""
    return np.where(features < TRIGRAMS, 1 / np.sqrt(np.maximum(count - 1, 1)), 1.0)


def margins(texts: pa.Array, weights: np.ndarray, bias: float) -> np.ndarray:
    """How far each text lies on the good side of the model."""
    out = np.full(len(texts), bias)
    for first, part in chunks(texts):
        features, row = find_features(part)
        count = np.bincount(row, minlength=len(part))[row]
        out[first:first + len(part)] += np.bincount(row, weights[features] * sizes(features, count), len(part))
    return out


def fit_hinge(rows: list[np.ndarray], good: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias with the least hinge loss, by dual coordinate descent over the rows."""
    weights, bias = np.zeros(len(ratios)), 0.0
    values = [ratios[f] * sizes(f, len(f)) for f in rows]
    norms = [float(v @ v) + 1 for v in values]
    signs = np.where(good, 1.0, -1.0)
    # Both classes weigh the same in the loss, however many rows they have.
    limits = COST * np.where(good, 0.5 / max(good.mean(), 1e-9), 0.5 / max(1 - good.mean(), 1e-9))
    duals = np.zeros(len(rows))
    order = np.random.default_rng(7)
    for _ in range(PASSES):
        for k in order.permutation(len(rows)):
            gradient = signs[k] * (values[k] @ weights[rows[k]] + bias) - 1
            new = min(max(duals[k] - gradient / norms[k], 0.0), limits[k])
            if step := (new - duals[k]) * signs[k]:
                weights[rows[k]] += step * values[k]
                bias += step
                duals[k] = new
    return weights * ratios, bias


def fit_odds(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the log odds of being good against the margin, by Newton steps with smoothed targets."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x = np.column_stack([margin, np.ones(len(margin))])
    line = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -50, 50)))
        curvature = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        line += np.linalg.solve(curvature, x.T @ (target - p) - 1e-3 * line)
    return float(line[0]), float(line[1])


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality", rows: int = TRAINING_ROWS) -> Model:
    """Fit a model on at most ``rows`` of the labelled texts, those whose ids hash lowest.

    ``labels`` has 1 for good and 0 for bad texts by id; rows with another or no
    label are left out. A quarter of the rows sets the odds. Without rows of
    both classes every text gets the share of good rows, or 1 if there are none.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in chunks(batch.column(0)):
                found, row = find_features(part)
                cuts = np.searchsorted(row, np.arange(len(part) + 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(found, pa.int32())), batch.column(1).slice(first, len(part)), batch.column(2).slice(first, len(part))],
                    names=["features", "good", "place"])

    place = F.xxhash64("id", F.lit(1))
    chosen = (labels.where(F.col(label_column).isin(0, 1)).select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("good"))
              .orderBy(place, "good").limit(rows))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "id").select("text", "good", place.alias("place"))
    sample = texts.mapInArrow(features, "features array<int>, good int, place long").toPandas().sort_values("place", kind="stable")
    empty = np.zeros(FEATURES)
    good = sample["good"].to_numpy(bool)
    if good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2) if len(good) else 1 - 1e-9
        return Model(empty, 0.0, 0.0, float(np.log(share / (1 - share))))
    sets = [np.asarray(f, np.int64) for f in sample["features"]]
    checks = np.arange(len(sets)) % 4 == 3
    if len(set(good[checks])) < 2 or len(set(good[~checks])) < 2:
        checks = np.zeros(len(sets), bool)
    counts = [np.bincount(np.concatenate([s for s, g, c in zip(sets, good, checks) if g == side and not c]), minlength=FEATURES) + SMOOTHING for side in (True, False)]
    ratios = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    weights, bias = fit_hinge([s for s, c in zip(sets, checks) if not c], good[~checks], ratios)
    held = checks if checks.any() else ~checks
    margin = np.array([weights[s] @ sizes(s, len(s)) + bias for s, h in zip(sets, held) if h])
    return Model(weights, bias, *fit_odds(margin, good[held]))


def quality_score(model: Model, text: Column, session) -> Column:
    """Probability that a text is good; a null text counts as empty and has no features."""
    shared = session.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        m = shared.value
        return pd.Series(m.probabilities(margins(pa.array(texts, pa.large_string(), from_pandas=True), m.weights, m.bias)))

    return score(text)
