"""Quality rules: word counts that rule a text out, and a likelihood ratio that judges the rest.

The ratio compares two multinomials over hashed one- and two-word n-grams:
one from documents that are trusted as a target, one from the whole corpus.
A text's score is the mean log ratio of its n-grams, so length does not
matter, and each document is judged by the same fixed threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracksight.llm.textbytes import (
    SPACES, SpanHasher, append_columns, mix, pieces, prepare_workers, row_sums, utf8, words, written,
)
from tracksight.operators.anomaly import exact_quantile

BUCKET_BITS = 16
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
TRUSTED_LOSS = 0.002
FILTER_WORD_BITS = 18
# Occurrences that an n-gram needs before its own ratio outweighs 'as in the corpus'.
PRIOR_COUNT = 10

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def _buckets(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word and of each word pair within a row (-1 at a row's last word)."""
    shift = np.uint64(64 - BUCKET_BITS)
    one = SpanHasher(_LOWER[data])(starts, ends)
    two = np.full(len(one), -1)
    if len(one) > 1:
        two[:-1] = (mix(one[:-1] * np.uint64(3) + one[1:]) >> shift).astype(np.int64)
    two[bounds[1:][bounds[1:] > bounds[:-1]] - 1] = -1
    return (one >> shift).astype(np.int64), two


def ngram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    starts, ends, bounds = words(data, offsets, SPACES)
    one, two = _buckets(data, starts, ends, bounds)
    size = 1 << BUCKET_BITS
    return np.bincount(one, minlength=size) + np.bincount(two[two >= 0], minlength=size)


def mean_ratios(data: np.ndarray, offsets: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    """Mean log ratio over the n-grams of each row, 0 without a word."""
    starts, ends, bounds = words(data, offsets, SPACES)
    one, two = _buckets(data, starts, ends, bounds)
    total = row_sums(ratio[one] + np.where(two >= 0, ratio[two], 0), bounds)
    return total / np.maximum(2 * np.diff(bounds) - 1, 1)


def text_counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Word, symbol, line and repetition counts of each row of a piece."""
    rows = len(offsets) - 1
    starts, ends, bounds = words(data, offsets, SPACES)
    n_words = np.diff(bounds)

    def within(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])

    span = SpanHasher(data)
    # Lines: each row ends one, as does each line feed.
    feeds = np.flatnonzero(data == 0x0A)
    line_ends = np.sort(np.concatenate([feeds, offsets[1:]]), kind="stable")
    line_starts = np.sort(np.concatenate([feeds + 1, offsets[:-1]]), kind="stable")
    line_row = np.searchsorted(offsets, line_starts, "right") - 1  # exact for lines that are not empty
    spoken = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    key = mix(span(line_starts[spoken], line_ends[spoken]) + line_row[spoken].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first = np.unique(key, return_index=True)
    lines = np.bincount(line_row[spoken], minlength=rows) - np.bincount(line_row[spoken][first], minlength=rows)

    repeated = np.zeros(len(starts) + 3, bool)
    row_of = np.repeat(np.arange(rows), n_words)
    at = np.flatnonzero(np.arange(len(starts)) + 3 <= bounds[row_of + 1]) if len(starts) else np.zeros(0, np.int64)
    if len(at):
        h = span(starts, ends)
        window = mix((h[at] * np.uint64(3) + h[at + 1]) * np.uint64(5) + h[at + 2])
        _, which, count = np.unique(mix(window + row_of[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)),
                                    return_inverse=True, return_counts=True)
        twice = at[count[which] > 1]
        for k in range(3):
            repeated[twice + k] = True
    return {"n_words": n_words, "word_chars": within(~SPACES[data] & ((data & 0xC0) != 0x80)),
            "n_symbols": within(_SYMBOLS[data]), "n_dup_lines": lines,
            "n_repeat_words": np.diff(np.concatenate([[0], np.cumsum(repeated)])[bounds])}


class TargetModel:
    """Log ratios by bucket and the least score that passes."""

    def __init__(self, ratio: np.ndarray, threshold: float):
        self.ratio, self.threshold = ratio, threshold


def corpus_counts(df: DataFrame, text_col: str = "text") -> np.ndarray:
    """N-gram counts by bucket over every whole text.

    Each task adds up its own table, so at most one row per bucket and task is
    shuffled, and one row per bucket (65,536 in all) reaches Spark's driver.
    """
    prepare_workers(df.sparkSession)

    def run(batches):
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            data, offsets = utf8(batch.column(0))
            for i, j in pieces(offsets):
                total += ngram_counts(data[offsets[i]: offsets[j]], offsets[i: j + 1] - offsets[i])
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "n"])

    counted = df.select(text_col).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    table = counted.toArrow()
    out = np.zeros(1 << BUCKET_BITS)
    out[table["bucket"].to_numpy()] = table["n"].to_numpy()
    return out


def _likely_among(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """All documents whose id is in ``ids``, and few others, so that a join need not shuffle every text.

    Each id sets one of 16.8 million bits by its hash.  At most 262,144 words of
    64 bits are broadcast; beyond some ten million ids fewer documents are left out.
    """
    hashed = F.xxhash64("doc_id")
    word, bit = F.shiftrightunsigned(hashed, 64 - FILTER_WORD_BITS), hashed.bitwiseAND(F.lit(63)).cast("int")
    words_set = ids.groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits"))
    return (documents.withColumn("_word", word).join(F.broadcast(words_set), "_word")
            .where(F.getbit("_bits", bit) == 1).drop("_word", "_bits"))


def fit_target(documents: DataFrame, trusted: DataFrame) -> TargetModel:
    """Compare all trusted documents with the whole corpus.

    ``trusted`` has the doc_id of documents that stand for what is wanted.  One
    half of them, by a hash of the id, gives the target's n-grams.  The other
    half, which those counts have not seen, sets the threshold: it lets all but
    0.2% of these documents pass, with a margin below that.  If a half has no
    documents everything passes.
    """
    ids = trusted.select("doc_id").distinct()  # an inner join, as Spark would move a semi join before the filter
    texts = written(_likely_among(documents.where(F.col("text").isNotNull()), ids).join(
        ids.hint("merge"), "doc_id").select("text", (F.xxhash64("doc_id") % 2 == 0).alias("known")), "trusted_texts")
    raw, target = corpus_counts(documents), corpus_counts(texts.where("known"))
    expected = raw * (target.sum() / max(raw.sum(), 1))
    ratio = np.log((target + PRIOR_COUNT) / (expected + PRIOR_COUNT))
    scores = written(append_columns(texts.where("NOT known"), "text", [T.StructField("score", T.DoubleType())],
                                    lambda: lambda data, offsets: [mean_ratios(data, offsets, ratio)]).select("score"), "trusted_scores")
    low, middle = (exact_quantile(scores, "score", q) for q in (TRUSTED_LOSS, 0.5))
    if not target.any() or low is None:
        return TargetModel(np.zeros(1 << BUCKET_BITS), -np.inf)
    return TargetModel(ratio, low - 0.5 * (middle - low))


def judge_quality(df: DataFrame, model: TargetModel, text_col: str = "text") -> DataFrame:
    """Add the counts, base_failed, target_score and kept to every row, without a shuffle.

    base_failed: fewer than 50 words, or more than half of the words in
    three-word windows that occur twice or more.  kept: not base_failed, and
    the mean log ratio reaches the model's threshold.  A null text has no words.
    """
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def apply(data, offsets):
        counts = text_counts(data, offsets)
        failed = (counts["n_words"] < LEAST_WORDS) | (
            100 * counts["n_repeat_words"] > MOST_REPEATED_PERCENT * counts["n_words"])
        score = mean_ratios(data, offsets, model.ratio)
        return [*[counts[n].astype(np.int64) for n in names], failed, score, ~failed & (score >= model.threshold)]

    fields = [*[T.StructField(n, T.LongType()) for n in names], T.StructField("base_failed", T.BooleanType()),
              T.StructField("target_score", T.DoubleType()), T.StructField("kept", T.BooleanType())]
    return append_columns(df, text_col, fields, lambda: apply)
