"""Evaluation of binary scores: confusion counts, metrics, curves and AUC.

Inputs are scored rows with a score, a 0/1 label and optionally a split
name.  Rows are first reduced to counts per distinct score; ordered sums over
those counts use :mod:`tracksight.operators.ordered`, so even with one
distinct score per row no step runs in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tracksight.operators.ordered import running_totals, with_previous, with_ranges
from tracksight.session import written_once


def _ratio(num: Column, den: Column, zero: float | None = 0.0) -> Column:
    q = F.try_divide(num.cast("double"), F.nullif(den.cast("double"), F.lit(0.0)))
    return q if zero is None else F.coalesce(q, F.lit(zero))


def predicted(score: str, threshold: float) -> Column:
    """1 when the score is at or above the threshold (inclusive), else 0."""
    return (F.col(score) >= F.lit(threshold)).cast("int")


def confusion_counts(scored: DataFrame, threshold: float, score: str = "score",
                     label: str = "label", by: Sequence[str] = ("split",)) -> DataFrame:
    """tp, fp, fn, tn and rows per group at a threshold."""
    p = F.col(score) >= F.lit(threshold)
    y = F.col(label) == 1
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(y & p).alias("tp"), F.count_if(~y & p).alias("fp"),
        F.count_if(y & ~p).alias("fn"), F.count_if(~y & ~p).alias("tn"))


def confusion_matrix(scored: DataFrame, threshold: float = 0.5, score: str = "score",
                     label: str = "label", by: Sequence[str] = ("split",),
                     groups: Sequence[str] = ()) -> DataFrame:
    """One row per (group, actual, predicted), empty cells with 0 rows.

    ``groups`` names values of the first ``by`` column that are listed even
    when no row has them; it needs ``by`` to be that one column.
    """
    counts = confusion_counts(scored, threshold, score, label, by)
    if groups:
        (split,) = by
        listed = scored.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, groups))).alias(split))
        counts = listed.join(counts, split, "full").na.fill(0, ["rows", "tp", "fp", "fn", "tn"])
    cells = [("tn", 0, 0), ("fp", 0, 1), ("fn", 1, 0), ("tp", 1, 1)]
    stacked = F.inline(F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                                          F.col(n).alias("rows")) for n, a, p in cells]))
    return counts.select(*by, stacked)


def metric_columns() -> dict[str, Column]:
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    return {
        "accuracy": _ratio(tp + tn, tp + fp + fn + tn),
        "precision": precision,
        "recall": recall,
        "f1": _ratio(2 * tp, 2 * tp + fp + fn),
    }


def classification_metrics(scored: DataFrame, threshold: float = 0.5, score: str = "score",
                           label: str = "label", by: Sequence[str] = ("split",)) -> DataFrame:
    """Accuracy, precision, recall and F1 of class 1 per group; 0/0 gives 0."""
    counts = confusion_counts(scored, threshold, score, label, by)
    return counts.select(*by, *[c.alias(n) for n, c in metric_columns().items()])


def score_counts(scored: DataFrame, score: str = "score", label: str = "label",
                 by: Sequence[str] = ()) -> DataFrame:
    """Positive and negative rows per distinct score (and group)."""
    return scored.groupBy(*by, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) != 1).alias("neg"))


def auc_of_scores(scored: DataFrame, score: str = "score", label: str = "label",
                  by: Sequence[str] = ("split",), ranges: int | None = None) -> DataFrame:
    """Exact AUC: chance a positive outscores a negative, ties counting half.

    NULL when a class is absent from the group.
    """
    counts = written_once(score_counts(scored, score, label, by))
    cum = running_totals(counts, score, ["neg"], by, descending=False, ranges=ranges)
    below = F.col("cum_neg") - F.col("neg")
    per = cum.groupBy(*by).agg(
        F.sum(F.col("pos") * (below + F.col("neg") * F.lit(0.5))).alias("wins"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return per.select(*by, _ratio(F.col("wins"), F.col("P").cast("double") * F.col("N"), None).alias("auc_score"))


def roc_auc(scored: DataFrame, threshold: float = 0.5, score: str = "score",
            label: str = "label", by: Sequence[str] = ("split",),
            ranges: int | None = None) -> DataFrame:
    """AUC of hard predictions at a threshold and AUC of the scores, per group.

    The AUC of 0/1 predictions is ``(TPR + TNR) / 2``.
    """
    c = confusion_counts(scored, threshold, score, label, by)
    hard = c.select(*by, F.when((F.col("tp") + F.col("fn") == 0) | (F.col("tn") + F.col("fp") == 0),
                                F.lit(None).cast("double"))
                    .otherwise((F.col("tp") / (F.col("tp") + F.col("fn"))
                                + F.col("tn") / (F.col("tn") + F.col("fp"))) / 2).alias("auc_hard"))
    return hard.join(auc_of_scores(scored, score, label, by, ranges), list(by))


def precision_recall_curve(scored: DataFrame, score: str = "score", label: str = "label",
                           by: Sequence[str] = (), ranges: int | None = None) -> DataFrame:
    """tp, fp, precision and recall of ``score >= t`` at every distinct score ``t``."""
    return _curve(written_once(score_counts(scored, score, label, by)), score, by, ranges)


def _curve(counts: DataFrame, score: str, by: Sequence[str], ranges: int | None) -> DataFrame:
    cum = running_totals(counts, score, ["pos", "neg"], by, descending=True, ranges=ranges)
    P = F.max("cum_pos").over(Window.partitionBy(*by)) if by else counts.select(F.sum("pos")).scalar()
    out = cum.select(*by, F.col(score).alias("threshold"),
                     F.col("cum_pos").cast("bigint").alias("tp"),
                     F.col("cum_neg").cast("bigint").alias("fp"),
                     P.alias("__P"))
    return out.select(*by, "threshold", "tp", "fp",
                      _ratio(F.col("tp"), F.col("tp") + F.col("fp"), None).alias("precision"),
                      _ratio(F.col("tp"), F.col("__P"), None).alias("recall"))


def best_f1_threshold(scored: DataFrame, score: str = "score", label: str = "label",
                      ranges: int | None = None) -> DataFrame:
    """The threshold with the highest F1 of ``score >= t``; the lowest wins ties.

    F1 is ``2tp / (tp + fp + P)`` (0 when that is 0/0).  One row.
    """
    counts = written_once(score_counts(scored, score, label))
    curve = _curve(counts, score, (), ranges)
    P = counts.select(F.sum("pos")).scalar()
    f1 = _ratio(2 * F.col("tp"), F.col("tp") + F.col("fp") + P)
    return (curve.withColumn("f1", f1)
            .orderBy(F.desc("f1"), F.asc("threshold")).limit(1)
            .select("threshold", "f1", "precision", "recall"))


def roc_curve(scored: DataFrame, score: str = "score", label: str = "label",
              ranges: int | None = None) -> DataFrame:
    """ROC points at each distinct score, collinear interior points dropped.

    A point is kept when it is the first or last, or when the counts of the
    next lower score differ from its own (a non-zero second difference of
    the cumulative counts).  The start point (0, 0) has a NULL threshold.
    """
    counts = written_once(score_counts(scored, score, label))
    cum = running_totals(counts, score, ["pos", "neg"], descending=True, ranges=ranges)
    nxt = with_previous(cum, score, ["pos", "neg"], ranges=ranges, prefix="lower_")
    P, N = counts.select(F.sum("pos")).scalar(), counts.select(F.sum("neg")).scalar()
    top = counts.select(F.max(score)).scalar()
    keep = ((F.col(score) == top) | F.col("lower_pos").isNull()
            | (F.col("lower_pos") != F.col("pos")) | (F.col("lower_neg") != F.col("neg")))
    points = nxt.where(keep).select(
        F.col(score).cast("double").alias("threshold"),
        _ratio(F.col("cum_neg"), N, None).alias("fpr"),
        _ratio(F.col("cum_pos"), P, None).alias("tpr"))
    start = scored.sparkSession.range(1).select(
        F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"),
        F.lit(0.0).alias("tpr"))
    return start.unionByName(points)


def binned_auc(scored: DataFrame, score: str = "score", label: str = "label",
               by: Sequence[str] = ("split",), bins: int = 1000) -> DataFrame:
    """Approximate AUC per group from counts in score bins, for very large inputs.

    Bin edges are approximate quantiles of each class's scores, so every bin
    holds at most about ``2/bins`` of either class; pairs inside a bin count
    as ties, which bounds the error by about ``1/bins``.  Work: one quantile
    sketch pass and one aggregate of (group, bin) counts.
    """
    probs = [i / bins for i in range(1, bins)]
    edges_row = scored.agg(
        F.percentile_approx(F.when(F.col(label) == 1, F.col(score).cast("double")), probs, 100_000),
        F.percentile_approx(F.when(F.col(label) != 1, F.col(score).cast("double")), probs, 100_000),
    ).first()
    edges = sorted({float(v) for part in edges_row for v in (part or [])})
    splits = [float("-inf"), *edges, float("inf")]
    from pyspark.ml.feature import Bucketizer
    tmp = "__score_double"
    binned = Bucketizer(splits=splits, inputCol=tmp, outputCol="__bin").transform(
        scored.withColumn(tmp, F.col(score).cast("double")))
    counts = binned.groupBy(*by, "__bin").agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    cum = running_totals(counts, "__bin", ["neg"], by, ranges=1)
    below = F.col("cum_neg") - F.col("neg")
    per = cum.groupBy(*by).agg(
        F.sum(F.col("pos") * (below + F.col("neg") * F.lit(0.5))).alias("wins"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return per.select(*by, _ratio(F.col("wins"), F.col("P").cast("double") * F.col("N"), None).alias("auc_score"))


__all__ = [
    "binned_auc", "best_f1_threshold", "classification_metrics", "confusion_counts",
    "confusion_matrix", "precision_recall_curve", "roc_auc", "roc_curve", "auc_of_scores",
    "predicted", "score_counts", "with_ranges",
]
