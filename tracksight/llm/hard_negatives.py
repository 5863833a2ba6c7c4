"""Hard negatives: rows of other labels that score just below an anchor's positives.

Each positive of an anchor asks for the best negatives in a window of scores
that ends a little below its own score.  The windows of one anchor overlap.
Their upper limits cut the scores into disjoint slots, and every task keeps
only the best few rows of each slot.  All rows below a limit are the slots from
there down, so reading the merged slots downwards from a positive's limit
answers its window, and no row is kept once for each window it lies in.

Anchors meet all rows in blocks of bounded size.  Only the best rows of a block
leave it, so what is shuffled does not hold scores of all pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracksight.llm.vectors import finite, matrix
from tracksight.operators.parallel import spread_groups, worker_slots
from tracksight.session import written_once

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
LEAST_PERCENT = 30
MOST_PERCENT = 90
_ROW_NUMBERS = 1 << 21
_ANCHOR_NUMBERS = 1 << 18
_EXACT = 2.0**53


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, highest first and ties by smaller id."""
    at = np.arange(len(scores))
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Integer inner products of scaled vectors."""
    a, r = np.floor(SCALE * anchors), np.floor(SCALE * rows)
    if a.size and r.size and np.abs(a).max() * np.abs(r).max() * a.shape[1] >= _EXACT:
        return a.astype(np.int64) @ r.astype(np.int64).T
    return (a @ r.T).astype(np.int64)


def _block_best(anchors: pa.Table, rows: pa.Table, choose: Callable) -> pa.Table:
    """The rows of one block that ``choose`` keeps for each anchor, as (anchor_id, slot, id, score)."""
    out = []
    if len(anchors) and len(rows):
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        vectors, asked = matrix(rows["vector"]), matrix(anchors["vector"])
        step = max(1, _ROW_NUMBERS // len(rows))
        for start in range(0, len(anchors), step):
            part = anchors.slice(start, step).drop_columns(["vector"]).to_pylist()
            for anchor, scores in zip(part, _scores(asked[start: start + step], vectors)):
                for slot, at in choose(anchor, scores, ids, labels):
                    out.append((np.full(len(at), anchor["id"]), np.full(len(at), slot), ids[at], scores[at]))
    columns = [np.concatenate(c).astype(np.int64) for c in zip(*out)] or [np.zeros(0, np.int64)] * 4
    return pa.table(dict(zip(("anchor_id", "slot", "id", "score"), columns)))


def _positives(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray):
    at = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["id"]))
    yield 0, at[_first(scores[at], ids[at], POSITIVES)]


def _negatives(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray):
    """The first rows of each slot; ``limits`` are the slots' upper ends, highest first."""
    limits = anchor["limits"]
    for slot, high in enumerate(limits):
        low = limits[slot + 1] + 1 if slot + 1 < len(limits) else anchor["least"]
        at = np.flatnonzero((scores <= high) & (scores >= low) & (labels != anchor["label"]))
        yield slot, at[_first(scores[at], ids[at], NEGATIVES)]


def _best(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], choose: Callable, k: int) -> DataFrame:
    """The first k rows of each anchor and slot over all blocks."""
    anchor_blocks, row_blocks = blocks
    block = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    keys = ("dim", "anchor_block", "row_block")
    left = anchors.withColumn("anchor_block", block(anchor_blocks)).withColumn("row_block", every(row_blocks))
    right = rows.withColumn("row_block", block(row_blocks)).withColumn("anchor_block", every(anchor_blocks))
    found = spread_groups(left, *keys).groupBy(*keys).cogroup(spread_groups(right, *keys).groupBy(*keys)).applyInArrow(
        lambda a, r: _block_best(a, r, choose), "anchor_id long, slot long, id long, score long")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label") -> DataFrame:
    """Return anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Scores are inner products of vectors whose components are multiplied by 256
    and rounded down.  An anchor's positives are the five best rows of its label
    other than itself.  For each of them the ten best rows of other labels are
    returned whose score is between 30% and 90% of the positive's.  Equal scores
    go by smaller id, and ranks count from 1.

    ``anchors`` has the columns of ``rows``.  Rows without id or label take no
    part, nor do vectors that are null or hold a null or non-finite number;
    vectors are compared with those of their own length.  Scores have to fit 64
    bits.  A repeated row counts as often as it occurs.  Other columns are
    ignored, and an empty table gives an empty result.
    """
    def sound(df):
        vector = F.col(vector_col)
        return df.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite(vector)).select(
            F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
            F.size(vector).alias("dim"), vector.alias("vector"))

    rows, anchors = sound(rows), sound(anchors)
    size = rows.agg(F.count("*").alias("rows"), F.max("dim").alias("dim")).first()
    asked, width = anchors.count(), max(size["dim"] or 1, 1)
    blocks = (-(-asked * width // _ANCHOR_NUMBERS) or 1, max(-(-size["rows"] * width // _ROW_NUMBERS), worker_slots(rows)))

    positives = written_once(_best(anchors, rows, blocks, _positives, POSITIVES).where("score >= 0").select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.expr(f"(score * {MOST_PERCENT} - pmod(score * {MOST_PERCENT}, 100)) div 100").alias("high"),
        F.expr(f"(score * {LEAST_PERCENT} + pmod(-score * {LEAST_PERCENT}, 100)) div 100").alias("low")))
    windows = positives.groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_set("high"), asc=False).alias("limits"), F.min("low").alias("least"))
    slots = _best(anchors.join(windows, "id"), rows, blocks, _negatives, NEGATIVES)
    merged = slots.groupBy("anchor_id").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "id"))).alias("downwards"))
    window = F.filter(F.slice(F.filter("downwards", lambda n: -n["below"] <= F.col("high")), 1, NEGATIVES),
                      lambda n: -n["below"] >= F.col("low"))
    return (positives.join(merged, "anchor_id").select("anchor_id", "positive_id", "positive_score", F.posexplode(window))
            .select("anchor_id", "positive_id", (F.col("pos") + 1).alias("rank"), F.col("col.id").alias("negative_id"),
                    "positive_score", (-F.col("col.below")).alias("negative_score")))
