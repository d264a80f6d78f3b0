"""Toxicity scores from a classifier trained on toxic examples and unlabelled text.

Only confirmed toxic texts and a class prior are taken from the labels; all
other text counts as unlabelled, some of it toxic. The classifier minimises the
non-negative positive-unlabelled risk (Kiryo et al., 2017): the loss of
unlabelled text as negative is corrected by the share of it that the toxic
examples explain, and kept from falling below zero.

Features are a text's words and word beginnings, so inflected forms count too.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerlake.llm.pieces import LETTER, NUMBER, character_classes
from partnerlake.llm.worker_memory import return_freed_memory

# Bounds of the training sample: toxic texts, and unlabelled texts.
TOXIC_SAMPLE = 3000
UNLABELLED_SAMPLE = 6000
# Bound of the model's size.
FEATURES = 20_000

# A feature must be in this many toxic texts.
LEAST_TEXTS = 3

# Word beginnings of these lengths are features beside whole words.
BEGINNINGS = (4, 5, 6, 7)
SCAN_CHARS = 1_000_000
BASE = 0x9E3779B97F4A7C15 | 1
STEPS, RATE = 400, 0.1


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = np.ones(1, np.uint64), np.ones(1, np.uint64)


def text_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Index of the text and 32-bit feature of every distinct word and word beginning in texts.

    One that a text has twice gives a second feature, and a third one at three
    times. Hashes are polynomials of the code points, taken from prefix sums.
    """
    global _UP, _DOWN
    joined = "\n".join(texts).lower() if all(len(t) == len(t.lower()) for t in texts) else "\n".join(t.lower() for t in texts)
    lengths = [len(t.lower()) + 1 for t in texts]
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    if len(_UP) <= len(codes):
        _UP, _DOWN = _powers(BASE, 2 * len(codes) + 2), _powers(pow(BASE, -1, 1 << 64), 2 * len(codes) + 2)
    classes = character_classes()[codes]
    inside = np.concatenate([[False], (classes == LETTER) | (classes == NUMBER), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, stops = edges[::2], edges[1::2]
    sums = np.append(np.uint64(0), np.cumsum((codes.astype(np.uint64) + np.uint64(7)) * _UP[: len(codes)]))
    owner = np.searchsorted(np.cumsum(lengths), starts, "right")
    owners, hashes = [], []
    for size in (None, *BEGINNINGS):
        pick = slice(None) if size is None else stops - starts > size
        a, b = starts[pick], stops[pick] if size is None else starts[pick] + size
        value = ((sums[b] - sums[a]) * _DOWN[a] + np.uint64(size or 0)) * np.uint64(0xD6E8FEB86659FD93)
        owners.append(owner[pick])
        hashes.append((value >> np.uint64(32)).astype(np.uint32))
    pairs = np.sort(np.concatenate(owners).astype(np.uint64) << np.uint64(32) | np.concatenate(hashes))
    first = np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)]
    second = np.append(False, first[:-1])[: len(pairs)] & ~first
    third = np.append(False, second[:-1])[: len(pairs)] & ~first
    owner, feature = (pairs >> np.uint64(32)).astype(np.int64), pairs.astype(np.uint32)
    times = [(first, 0), (second, 1), (third, 2)]
    features = [(feature[at] + np.uint32(n)) * np.uint32(0x9E3779B1) for at, n in times]
    return np.concatenate([owner[at] for at, _ in times]), np.concatenate(features)


def _groups(texts: list[str]) -> Iterator[list[str]]:
    group: list[str] = []
    size = 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= SCAN_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


@dataclasses.dataclass
class Model:
    """Weights of features, in ascending order of the features, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        """A score from 0 to 1 for each text."""
        near = np.zeros(1 << 20, bool)
        near[self.features >> 12] = True
        out = []
        for group in _groups(texts):
            owner, found = text_features(group)
            maybe = near[found >> 12]
            owner, found = owner[maybe], found[maybe]
            at = np.minimum(np.searchsorted(self.features, found), max(len(self.features) - 1, 0))
            hit = self.features[at] == found if len(self.features) else np.zeros(0, bool)
            total = np.bincount(owner[hit], self.weights[at[hit]], len(group))
            out.append(1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30))))
        return np.concatenate(out) if out else np.zeros(0)


def _places(features: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Where among, an ascending array, has the features that it holds."""
    at = np.searchsorted(among, features)
    inside = at < len(among)
    inside[inside] = among[at[inside]] == features[inside]
    return at[inside]


def _shares(texts: list[np.ndarray], features: np.ndarray) -> np.ndarray:
    """The share of texts that have each of features."""
    count = np.zeros(len(features))
    for text in texts:
        count[_places(text, features)] += 1
    return count / len(texts)


def train(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> Model:
    """Fit a linear model on the distinct features of each text.

    Of all features, those enter that toxic texts have clearly more often than
    unlabelled ones. Without toxic texts, every score is 0.
    """
    if not toxic or not unlabelled or prior <= 0:
        return Model(np.zeros(0, np.uint32), np.zeros(0), -30.0)
    common, texts_with = np.unique(np.concatenate(toxic), return_counts=True)
    common = common[texts_with >= LEAST_TEXTS]
    p, u = _shares(toxic, common), _shares(unlabelled, common)
    mean = (p * len(toxic) + u * len(unlabelled)) / (len(toxic) + len(unlabelled))
    surprise = (p - u) / np.sqrt(mean * (1 - mean) * (1 / len(toxic) + 1 / len(unlabelled)) + 1e-12)
    chosen = np.sort(np.argsort(-surprise, kind="stable")[:FEATURES])
    chosen = common[chosen[(surprise[chosen] > 4) & (p[chosen] > 2 * u[chosen])]]
    # only the chosen features of all texts are held side by side
    found = [_places(x, chosen) for x in (*toxic, *unlabelled)]
    rows, columns = np.repeat(np.arange(len(found)), [len(x) for x in found]), np.concatenate(found)
    n, k = len(toxic) + len(unlabelled), len(chosen)
    weights, bias = np.zeros(k), 0.0
    first, second = np.zeros(k + 1), np.zeros(k + 1)
    is_toxic = np.arange(n) < len(toxic)
    share = np.where(is_toxic, prior / len(toxic), 1 / len(unlabelled))
    for step in range(1, STEPS + 1):
        g = np.bincount(rows, weights[columns], n) + bias
        score = 1 / (1 + np.exp(-np.clip(g, -30, 30)))
        slope = score * (1 - score)
        negative = (score[~is_toxic] * share[~is_toxic]).sum() - (score[is_toxic] * share[is_toxic]).sum()
        as_negative = np.where(is_toxic, -share, share) * slope
        if negative >= 0:
            gradient = as_negative - np.where(is_toxic, share, 0) * slope
        else:
            gradient = -as_negative  # climb back to a risk of zero
        full = np.append(np.bincount(columns, gradient[rows], k) + 1e-6 * weights, gradient.sum())
        first, second = 0.9 * first + 0.1 * full, 0.999 * second + 0.001 * full**2
        move = RATE * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-10)
        weights, bias = weights - move[:-1], bias - move[-1]
    return Model(chosen, weights, float(bias))


def _feature_rows(docs: DataFrame, ids: DataFrame) -> list[np.ndarray]:
    """Distinct features of the texts that ids (a bounded list of doc_ids) names."""

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(text_features([t])[1]).tobytes() for t in texts], index=texts.index, dtype=object)

    chosen = docs.join(F.broadcast(ids), "doc_id", "left_semi")
    return [np.frombuffer(r[0], np.uint32) for r in chosen.select(packed(F.coalesce("text", F.lit("")))).collect()]


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column) -> Model:
    """Train on docs and labels (doc_id, toxic), from rows where usable, a condition on doc_id, holds.

    At most TOXIC_SAMPLE toxic and UNLABELLED_SAMPLE other texts are used, taken
    by the hash of their doc_id. The class prior is the share of toxic labels.
    """
    known = labels.filter(usable & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    order = F.xxhash64("doc_id")
    toxic = known.filter("toxic = 1").select("doc_id").orderBy(order).limit(TOXIC_SAMPLE)
    other = docs.filter(usable & F.col("doc_id").isNotNull()).select("doc_id").orderBy(order).limit(UNLABELLED_SAMPLE)
    texts = docs.select("doc_id", "text")
    model = train(_feature_rows(texts, toxic), _feature_rows(texts, other), float(prior))
    return_freed_memory()
    return model


def toxicity_score(text: Column, model: Model) -> Column:
    """The model's score of each whole text, from 0 to 1. NULL and empty texts get the score of no evidence."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(texts.tolist()), index=texts.index)
        return_freed_memory()

    return scored(F.coalesce(text, F.lit("")))


THRESHOLD = 0.3


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score and prediction of every document. A quarter of the doc_ids is held out from training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_toxicity(docs, labels, ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of docs, with their columns, that score below THRESHOLD."""
    model = fit_toxicity(docs, labels, F.lit(True))
    return docs.filter(toxicity_score(F.col("text"), model) < THRESHOLD)
