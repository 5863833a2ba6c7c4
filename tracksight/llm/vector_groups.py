"""Groups of vectors that are nearly the same, found through a pivot-permutation index.

Reference points, the pivots, are drawn from the vectors.  Each vector is
described by the order of its nearest pivots.  Vectors that point almost the
same way have mostly the same ones, so an inverted list per pivot brings them
together.  Pairs of a list that share enough pivots are verified by cosine.  A
pair meets in several lists, but counts only in that of its least shared pivot.

Large groups of copies never become pairs.  Equal vectors are one entry with a
weight.  Vectors within half the linking angle of a pivot form its ball: any two
of them are linked, whatever lies between them, so only their number matters.
Vectors outside a ball that are near enough to link with a member are compared
with its members.

Lists are cut into blocks of bounded size, and each pair of blocks is one piece
of work.  A piece returns one row for each linked vector: how many links it has
and the smallest vector it hangs together with there.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracksight.llm.components import connected_components
from tracksight.llm.textbytes import prepare_workers
from tracksight.llm.vector_search import usable
from tracksight.llm.vectors import matrix
from tracksight.operators.parallel import spread_groups
from tracksight.session import written_once

MIN_COSINE = 0.9
NEAREST_PIVOTS = 8
SHARED_PIVOTS = 2
LEAST_PIVOTS = 64
PIVOT_NUMBERS = 1 << 22
BLOCK_NUMBERS = 1 << 19
_PAIRS = 1 << 18
_BROADCAST_LISTS = 1 << 20
_MARGIN = 1e-9


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _apart(vectors: np.ndarray, cosine: float) -> np.ndarray:
    """The unit vectors without those that lie within an angle of an earlier one."""
    chosen = np.zeros((0, vectors.shape[1]))
    for start in range(0, len(vectors), 256):
        part = vectors[start: start + 256]
        part = part[(part @ chosen.T < cosine).all(axis=1)]
        near, kept = part @ part.T >= cosine, []
        for row in range(len(part)):
            if not near[row, kept].any():
                kept.append(row)
        chosen = np.concatenate([chosen, part[kept]])
    return chosen


def draw_pivots(vectors: DataFrame, count: int, cosine: float) -> dict[int, np.ndarray]:
    """At most ``count`` pivots by vector length, no two of them within an angle of each other.

    Twice as many vectors, those with the lowest hash of their id, go to the
    driver, where vectors close to an earlier one are left out.
    """
    drawn = vectors.orderBy(F.xxhash64("id"), "id").limit(2 * count).select("dim", "vector").toArrow()
    dims = drawn["dim"].to_numpy()
    return {int(dim): _apart(_unit(matrix(drawn["vector"].filter(pa.array(dims == dim)))), cosine)[:count]
            for dim in np.unique(dims)}


def _reference_points(pivots: dict[int, np.ndarray], dim: int) -> tuple[np.ndarray, int]:
    """Pivots for one vector length, filled up with random directions, and how many are vectors of the table."""
    drawn = pivots.get(dim, np.zeros((0, dim)))
    missing = max(LEAST_PIVOTS - len(drawn), 0)
    return np.concatenate([drawn, _unit(np.random.default_rng(dim).standard_normal((missing, dim)))]), len(drawn)


def _describe(batches: Iterable[pa.RecordBatch], pivots: dict[int, np.ndarray], link: float) -> Iterator[pa.RecordBatch]:
    """Add nearest pivots, own ball (-1: none) and balls with possible links to each vector."""
    half = math.acos(link) / 2
    inside, reach = math.cos(half) + _MARGIN, math.cos(min(3 * half, math.pi)) - _MARGIN
    for batch in batches:
        dims = batch["dim"].to_numpy()
        for dim in np.unique(dims):
            rows = batch.filter(pa.array(dims == dim))
            points, drawn = _reference_points(pivots, int(dim))
            cosines = _unit(matrix(rows["vector"])) @ points.T
            nearest = np.argsort(-cosines, axis=1, kind="stable")[:, :NEAREST_PIVOTS]
            first = nearest[:, 0]
            ball = np.where((first < drawn) & (cosines[np.arange(len(first)), first] >= inside), first, -1)
            within = cosines[:, :drawn] >= reach
            # Of two balls, the members of the later one visit the earlier one.
            within &= (np.arange(drawn) < ball[:, None]) | (ball[:, None] < 0)
            owner, near = np.nonzero(within)
            ends = np.searchsorted(owner, np.arange(len(first) + 1))
            lists = [pa.ListArray.from_arrays(pa.array(np.arange(len(first) + 1, dtype=np.int32) * NEAREST_PIVOTS),
                                              pa.array(nearest.astype(np.int32).ravel())),
                     pa.array(ball.astype(np.int32)),
                     pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(near.astype(np.int32)))]
            yield pa.RecordBatch.from_arrays([*rows.columns, *lists], names=[*rows.schema.names, "pivots", "ball", "near"])


def _join_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked members a and b one group, named by its smallest member."""
    while len(a):
        low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(group, high[apart], low[apart])
        while (group[group] != group).any():
            group[:] = group[group]


def _shared(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many pivots each row on the left shares with each on the right; negative ones never match."""
    count = np.zeros((len(left), len(right)), np.int8)
    for a in left.T:
        if (a >= 0).any():
            for b in right.T:
                count += a[:, None] == b
    return count


def _linked_pairs(left: np.ndarray, right: np.ndarray, left_pivots, right_pivots, pivot: int, link: float):
    """Linked pairs of a pivot's list that share enough pivots, of which this is the least."""
    later = _shared(np.where(left_pivots > pivot, left_pivots, -1), np.where(right_pivots > pivot, right_pivots, -2))
    a, b = np.nonzero(later >= SHARED_PIVOTS - 1)
    near = [np.einsum("ij,ij->i", left[a[k: k + _PAIRS]], right[b[k: k + _PAIRS]]) >= link for k in range(0, len(a), _PAIRS)]
    near = np.concatenate(near) if near else np.zeros(0, bool)
    a, b = a[near], b[near]
    earlier = np.zeros(len(a), bool)
    for p in left_pivots.T:
        for q in right_pivots.T:
            earlier |= (p[a] == q[b]) & (p[a] < pivot)
    return a[~earlier], b[~earlier]


def _links(piece: pa.Table, link: float) -> pa.Table:
    """Links of one piece of work: id, number of links, and the smallest id of its group there."""
    piece = piece.sort_by("id")
    ids, weights, second = (piece[c].to_numpy() for c in ("id", "weight", "second"))
    vectors = _unit(matrix(piece["vector"]))
    pivots = piece["pivots"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    left, right = np.flatnonzero(second == 0), np.flatnonzero(second == 1)
    in_ball, pivot, within = piece["in_ball"][0].as_py(), piece["pivot"][0].as_py(), not len(right)
    if within:
        right = left
    found, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
    step = max(1, _PAIRS // max(len(right), 1))
    for start in range(0, len(left), step):
        rows = left[start: start + step]
        if in_ball:
            a, b = np.nonzero(vectors[rows] @ vectors[right].T >= link)
        else:
            a, b = _linked_pairs(vectors[rows], vectors[right], pivots[rows], pivots[right], pivot, link)
        a, b = rows[a], right[b]
        if within:
            a, b = a[a < b], b[a < b]
        np.add.at(found, a, weights[b])
        np.add.at(found, b, weights[a])
        _join_groups(group, a, b)
    linked = np.flatnonzero(found)
    return pa.table({"id": ids[linked], "links": found[linked], "root": ids[group[linked]]})


def _pieces(described: DataFrame, block_rows: int, lists: int) -> DataFrame:
    """Every list entry, once for each pair of blocks it belongs to; there are at most ``lists`` lists."""
    columns = ("id", "weight", "vector", "pivots", "dim")
    listed = F.slice(F.sort_array("pivots"), 1, NEAREST_PIVOTS - SHARED_PIVOTS + 1)
    places = F.when(F.col("ball") < 0, F.transform(listed, lambda p: F.struct(
        F.lit(False).alias("in_ball"), p.alias("pivot"), F.lit(0).alias("second")))).otherwise(
        F.array(F.struct(F.lit(True).alias("in_ball"), F.col("ball").alias("pivot"), F.lit(0).alias("second"))))
    visits = F.transform("near", lambda p: F.struct(F.lit(True).alias("in_ball"), p.alias("pivot"), F.lit(1).alias("second")))
    entries = described.select(*columns, F.explode(F.concat(places, visits)).alias("place")).select(*columns, "place.*")
    key = ["dim", "in_ball", "pivot"]
    blocks = lambda second: F.ceil(F.count(F.when(F.col("second") == second, 1)) / block_rows).cast("int")
    sizes = entries.groupBy(*key).agg(blocks(0).alias("first_blocks"), blocks(1).alias("second_blocks"))
    if lists <= _BROADCAST_LISTS:
        sizes = F.broadcast(sizes)
    # A list is compared with itself; a ball only with its visitors.
    others = F.when(~F.col("in_ball") | (F.col("second") == 1), F.col("first_blocks")).otherwise(F.col("second_blocks"))
    own = F.when(F.col("second") == 1, F.col("second_blocks")).otherwise(F.col("first_blocks"))
    pairs = F.expr("""transform(sequence(0, others - 1), o -> CASE
        WHEN in_ball AND second = 1 THEN struct(o AS i, block AS j, 1 AS second)
        WHEN in_ball THEN struct(block AS i, o AS j, 0 AS second)
        ELSE struct(least(block, o) AS i, greatest(block, o) AS j, int(block > o) AS second) END)""")
    return (entries.join(sizes, key).withColumn("others", others).where("others > 0")
            .withColumn("block", F.pmod(F.xxhash64("id"), own).cast("int"))
            .withColumn("pair", F.explode(pairs)).select(*columns, "in_ball", "pivot", "pair.*"))


def near_duplicate_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           min_cosine: float = MIN_COSINE) -> DataFrame:
    """Return id, n_links, component_id and kept for every row.

    Vectors link when their cosine, in double precision, is at least
    ``min_cosine`` (above 0).  ``n_links`` counts the other vectors linked
    directly; ``component_id`` is the smallest id that links can reach, and
    ``kept`` marks the vector that has it.  No link below the limit is made.
    Links just above it can be missed when two vectors share too few pivots:
    pairs at the limit are found in about 99 of 100 cases, closer ones nearly
    always.

    The number of pivots grows with the root of the table, which keeps the work
    for each vector from growing as fast as the table, up to 32 MB of pivots.

    Vectors that are null, zero or hold a null or non-finite number link with
    nothing, nor do rows without an id; vectors link only with those of their
    own length.  A repeated row is a copy like any other.  Other columns are
    ignored, and an empty table gives an empty result.
    """
    prepare_workers(df.sparkSession)
    vector = F.col(vector_col)
    rows = df.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"),
                     (usable(vector) & F.col(id_col).isNotNull()).alias("usable"))
    print_ = [F.xxhash64("vector").alias("h1"), F.xxhash64(F.lit(1), "vector").alias("h2")]
    copies = rows.where("usable").select("id", "vector", *print_).groupBy("h1", "h2").agg(
        F.min(F.struct("id", "vector")).alias("first"), F.count("*").alias("weight"))
    distinct = written_once(copies.select("h1", "h2", "first.*", "weight", F.size("first.vector").alias("dim")))
    size = distinct.agg(F.count("*").alias("rows"), F.max("dim").alias("dim"), F.count_distinct("dim").alias("dims")).first()
    width = size["dim"] or 1
    wanted = 1 << max(math.ceil(math.log2(2 * math.sqrt(size["rows"] + 1))), 0)
    count = max(min(max(wanted, LEAST_PIVOTS), PIVOT_NUMBERS // width), 1)
    pivots = draw_pivots(distinct, count, math.cos(math.acos(min_cosine) / 2))
    places = T.ArrayType(T.IntegerType())
    schema = T.StructType([*distinct.schema.fields, T.StructField("pivots", places),
                           T.StructField("ball", T.IntegerType()), T.StructField("near", places)])
    described = written_once(distinct.mapInArrow(lambda b: _describe(b, pivots, min_cosine), schema))

    pieces = _pieces(described, max(BLOCK_NUMBERS // width, 1), 2 * size["dims"] * max(count, LEAST_PIVOTS))
    key = ("dim", "in_ball", "pivot", "i", "j")
    links = written_once(spread_groups(pieces, *key).groupBy(*key).applyInArrow(
        lambda piece: _links(piece, min_cosine), "id long, links long, root long"))
    balls = described.where("ball >= 0").groupBy("dim", "ball").agg(F.min("id").alias("leader"), F.sum("weight").alias("members"))
    found = links.groupBy("id").agg(F.sum("links").alias("links"))
    placed = written_once(described.select("h1", "h2", "id", "weight", "dim", "ball").join(balls, ["dim", "ball"], "left")
                          .withColumn("node", F.coalesce("leader", "id")))
    # A ball hangs together anyway, so only its leader enters the search for components.
    node = placed.select("id", "node")
    edges = (links.join(node.withColumnRenamed("node", "a"), "id")
             .join(node.select(F.col("id").alias("root"), F.col("node").alias("b")), "root").select("a", "b"))
    components = connected_components(edges)
    result = (placed.join(found, "id", "left").join(components, "node", "left")
              .select("h1", "h2", F.coalesce("component", "node").alias("component_id"),
                      (F.coalesce("links", F.lit(0)) + F.coalesce("members", "weight") - 1).alias("n_links")))
    linked = rows.where("usable").select("id", *print_).join(result, ["h1", "h2"]).select("id", "n_links", "component_id")
    alone = rows.where("NOT usable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.union(alone).select(F.col("id").alias(id_col), "n_links", "component_id",
                                      F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
