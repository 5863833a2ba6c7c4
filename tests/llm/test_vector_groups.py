"""Groups of near-equal vectors against cosines of all pairs."""

import numpy as np
import pytest

from tracksight.llm import vector_groups
from tracksight.llm.vector_groups import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<double>, n_links string"


def expected(vectors, limit=0.9):
    """Links and component of each vector from all pairs."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= limit
    np.fill_diagonal(near, False)
    component = np.arange(len(vectors))
    while True:
        least = np.minimum(component, np.where(near, component, len(vectors)).min(axis=1))
        if (least == component).all():
            return near.sum(axis=1), component
        component = least


def turned(rng, vectors, cosine):
    """Each vector turned by a given angle in a random direction."""
    off = rng.standard_normal(vectors.shape)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    off -= (off * unit).sum(axis=1, keepdims=True) * unit
    return cosine * unit + np.sqrt(1 - cosine**2) * off / np.linalg.norm(off, axis=1, keepdims=True)


def found(spark, vectors, **kwargs):
    df = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], SCHEMA)
    rows = sorted(near_duplicate_vectors(df, **kwargs).collect())
    assert [r.vec_id for r in rows] == list(range(len(vectors)))
    assert all(r.kept == (r.vec_id == r.component_id) for r in rows)
    return np.array([r.n_links for r in rows]), np.array([r.component_id for r in rows])


@pytest.mark.parametrize("block", [1 << 19, 32 * 40])
def test_copies_and_clusters_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_groups, "BLOCK_NUMBERS", block)  # the second makes blocks of 40 vectors
    rng = np.random.default_rng(5)
    alone = rng.standard_normal((400, 32))
    tight = turned(rng, np.repeat(alone[:1], 300, axis=0), 0.995)
    wide = turned(rng, np.repeat(alone[1:2], 100, axis=0), 0.96)  # linked to each other in part
    vectors = np.concatenate([tight, alone, wide, np.repeat(alone[5:6], 200, axis=0), 3 * alone[6:9]])
    vectors = vectors[rng.permutation(len(vectors))]
    links, components = found(spark, vectors)
    want_links, want_components = expected(vectors)
    assert (links <= want_links).all() and links.sum() >= 0.99 * want_links.sum()
    assert (components == want_components).all()


def test_recall_at_the_limit(spark):
    rng = np.random.default_rng(6)
    alone = rng.standard_normal((1500, 64))
    vectors = np.concatenate([alone, turned(rng, alone, 0.905)])
    links, _ = found(spark, vectors)
    want, _ = expected(vectors)
    assert (links <= want).all() and links.sum() >= 0.95 * want.sum()


def test_unusable_rows_and_lengths(spark):
    rows = [(4, [1.0, 0.0], "x"), (2, [2.0, 0.1], "x"), (2, [2.0, 0.1], "x"), (7, None, "x"), (8, [0.0, 0.0], "x"),
            (9, [1.0, None], "x"), (10, [float("inf"), 1.0], "x"), (11, [1.0, 0.0, 0.0], "x"), (None, [1.0, 0.0], "x"), (12, [], "x")]
    got = sorted(map(tuple, near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert got == sorted([(4, 2, 2, False), (2, 2, 2, True), (2, 2, 2, True), *[(i, 0, i, True) for i in (7, 8, 9, 10, 11, None, 12)]], key=str)


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
