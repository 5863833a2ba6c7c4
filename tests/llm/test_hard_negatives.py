"""Hard-negative mining against scores of all pairs in plain Python."""

import math

import numpy as np
import pytest

from tracksight.llm import hard_negatives
from tracksight.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, score string"


def expected(rows, anchors):
    sound = [(i, y, [math.floor(256 * x) for x in v]) for i, y, v, _ in rows
             if y is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, label, q in (r for r in sound if r[0] in anchors):
        scored = sorted((-sum(x * y for x, y in zip(q, v)), i, y) for i, y, v in sound if i != a and len(v) == len(q))
        for below, positive, _ in [s for s in scored if s[2] == label][:5]:
            p = -below
            fit = [(-n, i) for n, i, y in scored if y != label and 30 * p <= -100 * n <= 90 * p][:10]
            out += [(a, positive, rank, i, p, n) for rank, (n, i) in enumerate(fit, 1)]
    return sorted(out)


def rows_of(seed, count, spread):
    rng = np.random.default_rng(seed)
    vectors = np.round(rng.standard_normal((count, 4)) + spread, 1)  # coarse, so that scores tie
    rows = [(i, int(rng.integers(3)), v.tolist(), "x") for i, v in enumerate(vectors)]
    return rows + [(count, None, [1.0] * 4, "x"), (count + 1, 1, None, "x"), (count + 2, 1, [1.0, None, 0.0, 0.0], "x"),
                   (count + 3, 1, [1.0, float("nan"), 0.0, 0.0], "x"), (count + 4, 2, [0.0] * 4, "x"),
                   (count + 5, 1, [1.0, 1.0], "x"), (count + 6, 2, [0.5, 0.5], "x"), (count + 7, 1, [1.0, 0.9], "x")]


@pytest.mark.parametrize("seed, spread", [(1, 0.0), (2, 0.5), (3, 2.0)])
def test_equals_scores_of_all_pairs(spark, monkeypatch, seed, spread):
    monkeypatch.setattr(hard_negatives, "_ANCHOR_NUMBERS", 64)  # several blocks of anchors
    rows = rows_of(seed, 300, spread)
    df = spark.createDataFrame(rows, SCHEMA)
    anchors = {r[0] for r in rows if r[0] % 6 == 0 or r[0] >= 300}
    got = mine_hard_negatives(df, df.where("vec_id % 6 = 0 or vec_id >= 300")).collect()
    assert sorted(map(tuple, got)) == expected(rows, anchors)


def test_large_components_score_exactly():
    big = np.array([[2.0**20, 1.0]])
    assert hard_negatives._scores(big, big)[0, 0] == 2**56 + 2**16


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, empty).count() == 0
