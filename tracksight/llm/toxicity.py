"""Toxicity scores: a linear classifier over character n-grams scaled by log-count ratios.

A text's features are the distinct n-grams of two to five characters in it,
hashed into a fixed number of buckets.  Each feature is scaled by the log of
how much more often it occurs in toxic than in other texts (naive Bayes), and
a logistic regression is fitted on the scaled features.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tracksight.llm.samples import labelled_texts
from tracksight.llm.textbytes import append_columns, code_points, pieces, utf8

ORDERS = (2, 3, 4, 5)
BUCKET_BITS = 20
FEATURES = 20_000
LEAST_TEXTS = 4


@lru_cache(maxsize=1)
def _lower() -> np.ndarray:
    table = np.arange(0x110000, dtype=np.uint64)
    for c in range(0x10000):
        low = chr(c).lower()
        if len(low) == 1:
            table[c] = ord(low)
    return table


def _ngrams(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, bucket) pairs of a piece whose bucket is wanted."""
    points, lead = code_points(data)
    points = _lower()[points]
    at = np.searchsorted(lead, offsets)
    room = np.repeat(at[1:], np.diff(at)) - np.arange(len(points))  # characters left in the row
    found, hashed = [], points + np.uint64(1)
    for order in range(2, max(ORDERS) + 1):
        hashed = hashed[: len(points) - order + 1] * np.uint64(0x100000001B3) + points[order - 1:]
        if order not in ORDERS or not len(hashed):
            continue
        bucket = ((hashed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        hit = np.flatnonzero(wanted[bucket] & (room[: len(hashed)] >= order))
        found.append((np.searchsorted(at, hit, "right") - 1) << BUCKET_BITS | bucket[hit])
    pairs = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
    return pairs >> BUCKET_BITS, pairs & ((1 << BUCKET_BITS) - 1)


class NgramClassifier:
    """Weights by bucket and a bias."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias, self.wanted = weights, bias, weights != 0

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        row, bucket = _ngrams(data, offsets, self.wanted)
        total = np.bincount(row, self.weights[bucket], len(offsets) - 1) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def fit(texts: pa.Array, labels: np.ndarray, steps: int = 200, penalty: float = 1e-3) -> NgramClassifier:
    """Fit on texts and their 0/1 labels.

    With one class only, every text scores that class's share.  Without any
    text every score is 0.25, as nothing speaks for toxic.
    """
    data, offsets = utf8(texts)
    y = np.asarray(labels, np.float64)
    n, size = len(y), 1 << BUCKET_BITS
    share = (y.sum() + 1) / (n + 2) if n else 0.25
    if not n or y.min(initial=1) == y.max(initial=0):
        return NgramClassifier(np.zeros(size), float(np.log(share / (1 - share))))
    counts = np.zeros((2, size))
    everything = np.ones(size, bool)
    for i, j in pieces(offsets):
        row, bucket = _ngrams(data[offsets[i]: offsets[j]], offsets[i: j + 1] - offsets[i], everything)
        for label in (0, 1):
            counts[label] += np.bincount(bucket[y[i:j][row] == label], minlength=size)
    rates = (counts + 1) / (np.array([[n - y.sum()], [y.sum()]]) + 2)
    ratio = np.log(rates[1] / rates[0])
    strength = np.abs(ratio) * np.sqrt(counts.sum(axis=0)) * (counts.sum(axis=0) >= LEAST_TEXTS)
    chosen = np.argsort(-strength, kind="stable")[:FEATURES]
    chosen = chosen[strength[chosen] > 0]
    wanted = np.zeros(size, bool)
    wanted[chosen] = True

    rows, columns = [], []
    for i, j in pieces(offsets):
        row, bucket = _ngrams(data[offsets[i]: offsets[j]], offsets[i: j + 1] - offsets[i], wanted)
        rows.append(row + i)
        columns.append(bucket)
    row, bucket = np.concatenate(rows), np.concatenate(columns)
    place = np.zeros(size, np.int64)
    place[chosen] = np.arange(len(chosen))
    column, value = place[bucket], ratio[bucket]

    weights, bias = np.zeros(len(chosen)), float(np.log(share / (1 - share)))
    ahead, before = weights, weights
    balance = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9)) / n
    bound = 0.25 * np.bincount(row, value**2 , n).max(initial=1) * balance.max() * n + penalty
    for step in range(steps):  # accelerated gradient descent
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, value * ahead[column], n) + bias, -500, 500)))
        error = (p - y) * balance
        weights = ahead - (np.bincount(column, value * error[row], len(chosen)) + penalty * ahead) * 4 / bound
        bias -= float(error.sum())
        ahead = weights + (weights - before) * step / (step + 3)
        before = weights
    out = np.zeros(size)
    out[chosen] = weights * ratio[chosen]
    return NgramClassifier(out, bias)


def fit_on_documents(documents: DataFrame, labels: DataFrame, per_label: int = 1500) -> NgramClassifier:
    """Fit on a sample of at most ``per_label`` labelled documents of each class.

    ``labels`` has doc_id and label (0 or 1); null labels are left out.
    """
    sample = labelled_texts(documents, labels, per_label)
    return fit(sample["text"].combine_chunks(), sample["label"].to_numpy())


def score_toxicity(df: DataFrame, model: NgramClassifier, text_col: str = "text") -> DataFrame:
    """Add score (0 to 1, higher is more likely toxic) for each whole text, without a shuffle.

    Null and empty texts score by the bias alone.  Repeated rows score alike,
    an empty table gives an empty result, and a column named score gives way.
    """
    return append_columns(df, text_col, [T.StructField("score", T.DoubleType())],
                          lambda: lambda data, offsets: [model.scores(data, offsets)])
