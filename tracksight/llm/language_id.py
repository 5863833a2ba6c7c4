"""Language identification word by word with a linear-chain conditional random field.

Texts may switch language, so the model labels every word.  A word's features
are its affixes (up to three bytes at either end), its inner n-grams and the
word itself, which acts as a learned lexicon; all are hashed into one weight
table.  Learned transitions tie neighbouring words together, and
forward-backward gives each word's probability for each language.  A text's
language is the one with the largest mean probability over its words.

The recursions run over blocks of words at once: the product of a block's
transfer matrices carries the state across it, so a text of any length is
labelled exactly and without a loop over its words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracksight.llm.samples import labelled_texts
from tracksight.llm.textbytes import SpanHasher, append_columns, mix, pieces, utf8, words

FEATURE_BITS = 18
BLOCK = 48
UNDETERMINED = "und"

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word, bucket) pairs of the features of byte spans."""
    span = SpanHasher(data)
    size = ends - starts
    index = np.arange(len(starts))
    found = [(index, span(starts, ends) + np.uint64(1))]
    for n in (1, 2, 3):
        own = np.flatnonzero(size >= n)
        found.append((own, span(starts[own], starts[own] + n) * np.uint64(3) + np.uint64(n)))
        found.append((own, span(ends[own] - n, ends[own]) * np.uint64(5) + np.uint64(n)))
    for n in (2, 3):
        count = np.maximum(size - n + 1, 0)
        own = np.repeat(index, count)
        at = np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count) + starts[own]
        found.append((own, span(at, at + n) * np.uint64(7)))
    word = np.concatenate([w for w, _ in found])
    bucket = (mix(np.concatenate([h for _, h in found])) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    return word, bucket


def _sum_by(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.stack([np.bincount(index, column, size) for column in values.T], axis=1)


def distinct_words(data: np.ndarray, offsets: np.ndarray):
    """Byte spans of the distinct words of a piece, each word's place among them, and the rows' bounds."""
    starts, ends, bounds = words(data, offsets, ~_LETTERS)
    _, first, which = np.unique(SpanHasher(data)(starts, ends), return_index=True, return_inverse=True)
    return starts[first], ends[first], which, bounds


def forward_backward(potentials: np.ndarray, transition: np.ndarray, bounds: np.ndarray,
                     with_transitions: bool = False):
    """Label probabilities of every word, and if asked the expected transition counts.

    ``potentials`` has a positive row per word; ``bounds`` are the first
    words of the sequences, and the end.
    """
    n, k = potentials.shape
    sizes = np.diff(bounds)
    per_row = -(-sizes // BLOCK)
    row = np.repeat(np.arange(len(sizes)), per_row)
    number = np.arange(len(row)) - np.repeat(np.cumsum(per_row) - per_row, per_row)
    start = bounds[row] + number * BLOCK
    length = np.minimum(BLOCK, bounds[row + 1] - start)
    order = np.argsort(-length, kind="stable")
    start, length, number, row = start[order], length[order], number[order], row[order]
    active = np.searchsorted(-length, -np.arange(BLOCK), side="left")  # blocks longer than t words

    product = np.broadcast_to(np.eye(k), (len(start), k, k)).copy()
    for t in range(BLOCK):
        m = active[t]
        if not m:
            break
        step = (product[:m].reshape(-1, k) @ transition).reshape(m, k, k) * potentials[start[:m] + t][:, None, :]
        product[:m] = step / step.sum(axis=(1, 2), keepdims=True)

    # Carry the state over the blocks of each row, all rows at once.
    into, back = np.ones((len(start), k)), np.ones((len(start), k))
    by_number = np.lexsort((row, number))
    edges = np.searchsorted(number[by_number], np.arange(number.max(initial=-1) + 2))
    at = [by_number[edges[i]: edges[i + 1]] for i in range(len(edges) - 1)]
    for now, then in zip(at[:-1], at[1:]):
        now = now[np.searchsorted(row[now], row[then])]
        state = np.einsum("ni,nij->nj", into[now], product[now])
        into[then] = state / state.sum(axis=1, keepdims=True)
    for now, then in zip(at[-2::-1], at[:0:-1]):
        now = now[np.searchsorted(row[now], row[then])]
        state = np.einsum("nij,nj->ni", product[then], back[then])
        back[now] = state / state.sum(axis=1, keepdims=True)

    forward, state = np.empty((n, k)), into.copy()
    before = np.empty((n, k)) if with_transitions else None
    for t in range(BLOCK):
        m = active[t]
        if not m:
            break
        if with_transitions:
            before[start[:m] + t] = state[:m]
        step = (state[:m] @ transition) * potentials[start[:m] + t]
        state[:m] = step / step.sum(axis=1, keepdims=True)
        forward[start[:m] + t] = state[:m]
    state = back.copy()
    after = np.empty((n, k)) if with_transitions else None
    for t in range(BLOCK - 1, -1, -1):
        m = active[t]
        if not m:
            continue
        at_t = start[:m] + t
        forward[at_t] *= state[:m]
        weighted = potentials[at_t] * state[:m]
        if with_transitions:
            after[at_t] = weighted
        step = weighted @ transition.T
        state[:m] = step / step.sum(axis=1, keepdims=True)
    marginals = forward / forward.sum(axis=1, keepdims=True)
    if not with_transitions:
        return marginals
    scale = np.einsum("ni,ij,nj->n", before, transition, after)
    return marginals, transition * (before.T @ (after / scale[:, None]))


class WordLabeller:
    """Languages, feature weights and transition weights."""

    def __init__(self, languages: list[str], weights: np.ndarray, transitions: np.ndarray):
        self.languages, self.weights, self.transitions = languages, weights, transitions

    def potentials(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        word, bucket = word_features(data, starts, ends)
        score = _sum_by(word, self.weights[bucket], len(starts))
        return np.exp(np.maximum(score - score.max(axis=1, keepdims=True), -50))

    def word_probabilities(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each language for each word of a piece, and the rows' bounds."""
        data = _LOWER[data]
        starts, ends, which, bounds = distinct_words(data, offsets)
        if not len(which):
            return np.zeros((0, len(self.languages))), bounds
        potentials = self.potentials(data, starts, ends)[which]
        return forward_backward(potentials, np.exp(self.transitions), bounds), bounds

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        names = pa.array([*self.languages, UNDETERMINED])
        rows = len(offsets) - 1
        best, score = np.full(rows, len(self.languages)), np.zeros(rows)
        if self.languages:
            probability, bounds = self.word_probabilities(data, offsets)
            sums = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(probability, axis=0)])
            count = np.diff(bounds)
            share = (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(count, 1)[:, None]
            known = count > 0
            # Bytes beyond ASCII count as letters above; texts made of nothing else are looked at closely.
            ascii_letters = np.concatenate([[0], np.cumsum(_LETTERS[data] & (data < 0x80))])[offsets]
            for i in np.flatnonzero(known & (np.diff(ascii_letters) == 0)):
                known[i] = any(map(str.isalpha, data[offsets[i]: offsets[i + 1]].tobytes().decode(errors="replace")))
            best = np.where(known, share.argmax(axis=1), best)
            score = np.where(known, np.clip(share.max(axis=1), 0, 1), 0.0)
        return [names.take(pa.array(best)), pa.array(score)]


def fit(texts: pa.Array, languages: pa.Array, steps: int = 30, seed: int = 7) -> WordLabeller:
    """Fit on whole texts of known language.

    Texts have one language each, so sequences that switch are made from
    them: stretches of 5 to 60 words of all texts are put in random order,
    which teaches the transitions what a switch looks like.
    """
    data, offsets = utf8(texts)
    data = _LOWER[data]
    names = sorted(set(languages.to_pylist()))
    codes = np.searchsorted(names, languages.to_pylist()) if names else np.zeros(0, np.int64)
    spans, places, labels, base = [], [], [], 0
    for i, j in pieces(offsets):
        part = data[offsets[i]: offsets[j]]
        starts, ends, which, bounds = distinct_words(part, offsets[i: j + 1] - offsets[i])
        word, bucket = word_features(part, starts, ends)
        spans.append((word + base, bucket))
        places.append(which + base)
        labels.append(np.repeat(codes[i:j], np.diff(bounds)))
        base += len(starts)
    k = len(names)
    weights, transitions = np.zeros((1 << FEATURE_BITS, k)), np.zeros((k, k))
    if not base:
        return WordLabeller([], weights, transitions)
    word = np.concatenate([w for w, _ in spans])
    bucket = np.concatenate([b for _, b in spans])
    used, bucket = np.unique(bucket, return_inverse=True)
    place, label = np.concatenate(places), np.concatenate(labels)

    random = np.random.default_rng(seed)
    cuts = np.cumsum(random.integers(5, 61, len(place) // 5 + 1))
    cuts = np.concatenate([[0], cuts[cuts < len(place)], [len(place)]])
    stretch = random.permutation(len(cuts) - 1)
    order = np.concatenate([np.arange(cuts[s], cuts[s + 1]) for s in stretch])
    place, label = place[order], label[order]
    bounds = np.append(np.arange(0, len(place), 20 * BLOCK), len(place))
    inner = np.ones(len(place), bool)
    inner[bounds[:-1]] = False
    follows = np.flatnonzero(inner)
    seen = np.zeros((k, k))
    np.add.at(seen, (label[follows - 1], label[follows]), 1)
    truth = np.eye(k)[label]

    w, squares, moved = np.zeros((len(used), k)), np.full((len(used), k), 1e-6), np.full((k, k), 1e-6)
    for _ in range(steps):
        score = _sum_by(word, w[bucket], base)
        potentials = np.exp(np.maximum(score - score.max(axis=1, keepdims=True), -50))[place]
        probability, expected = forward_backward(potentials, np.exp(transitions), bounds, with_transitions=True)
        by_word = _sum_by(place, truth - probability, base)
        slope = _sum_by(bucket, by_word[word], len(used)) / len(place) - 1e-7 * w
        squares += slope**2
        w += 0.3 * slope / np.sqrt(squares)
        turn = (seen - expected) / len(place)
        moved += turn**2
        transitions += 0.3 * turn / np.sqrt(moved)
    weights[used] = w
    return WordLabeller(names, weights, transitions)


def fit_on_documents(documents: DataFrame, per_language: int = 150, lang_col: str = "lang") -> WordLabeller:
    """Fit on at most ``per_language`` documents of each language in ``lang_col``; nulls are left out."""
    sample = labelled_texts(documents, documents.select("doc_id", F.col(lang_col).alias("label")), per_language)
    return fit(sample["text"].combine_chunks(), sample["label"].combine_chunks())


def identify_language(df: DataFrame, model: WordLabeller, text_col: str = "text") -> DataFrame:
    """Add lang_pred and score (0 to 1) for each whole text, without a shuffle.

    Null texts and texts without a letter get ``und`` and score 0.
    """
    return append_columns(df, text_col, [T.StructField("lang_pred", T.StringType()),
                                         T.StructField("score", T.DoubleType())], lambda: model.predict)
