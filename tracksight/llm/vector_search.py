"""Approximate nearest neighbours by cosine with cross-polytope hashing.

Three rounds of random sign flips and a fast Hadamard transform turn a unit
vector pseudo-randomly; its hash is the signed axis it then lies nearest to.
Several tables use different flips.  A query looks into the cells of its
nearest axes in every table, and all vectors found there are compared exactly
on the original values.

Cells are cut into blocks of a bounded number of vectors, and a query visits
each block of a cell, so a cell that holds much of the corpus is spread over
many tasks and still searched in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracksight.llm.textbytes import prepare_workers

TABLES = 8
PROBES = 14
BLOCK_ROWS = 20_000
_SEED = 4177
_HASHED = "id long, vector array<double>, dim int, tbl int, cell int"


def _hadamard(x: np.ndarray) -> np.ndarray:
    rows, n = x.shape
    half = 1
    while half < n:
        pairs = x.reshape(rows, -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, n)
        half *= 2
    return x


def nearest_axes(vectors: np.ndarray, table: int, count: int) -> np.ndarray:
    """Codes of the ``count`` signed axes nearest to each turned vector, nearest first."""
    width = 1 << max(vectors.shape[1] - 1, 0).bit_length()
    flips = np.random.default_rng([_SEED, table, width]).choice([-1.0, 1.0], (3, width))
    turned = np.zeros((len(vectors), width))
    turned[:, : vectors.shape[1]] = vectors
    for signs in flips:
        turned = _hadamard(turned * signs) / np.sqrt(width)
    axes = np.concatenate([turned, -turned], axis=1)
    return np.argsort(-axes, axis=1, kind="stable")[:, : min(count, 2 * width)]


def usable(vector: Column) -> Column:
    """True for vectors of finite numbers that are not all zero."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def _hashed(df: DataFrame, tables: int, probes: int) -> DataFrame:
    """One row per table and probed cell of each vector."""

    def run(batches):
        for batch in batches:
            ids, column = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
            sizes = column.value_lengths().to_numpy(zero_copy_only=False)
            flat, starts = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()[:-1]
            for dim in np.unique(sizes):
                rows = np.flatnonzero(sizes == dim)
                vectors = flat[starts[rows][:, None] + np.arange(dim)]
                for table in range(tables):
                    cells = nearest_axes(vectors / np.abs(vectors).max(axis=1, keepdims=True), table, probes)
                    each, n = cells.shape[1], cells.size
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.repeat(ids[rows], each)),
                        column.take(pa.array(np.repeat(rows, each))),
                        pa.array(np.full(n, dim, np.int32)), pa.array(np.full(n, table, np.int32)),
                        pa.array(cells.ravel().astype(np.int32))], names=["id", "vector", "dim", "tbl", "cell"])

    return df.mapInArrow(run, _HASHED)


def _best(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The k nearest rows of one block for each query, by exact cosine."""

    def matrix(table):
        column = table["vector"].combine_chunks()
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)

    out = [[], [], []]
    if len(queries) and len(rows):
        x, ids = matrix(rows), rows["id"].to_numpy()
        size = np.sqrt((x * x).sum(axis=1))
        for query, q in zip(queries["id"].to_pylist(), matrix(queries)):
            norm = np.sqrt((q * q).sum())
            rough = np.where(ids == query, -np.inf, x @ q / size / norm)
            least = np.partition(rough, -k)[-k] if len(rough) > k else -2.0
            near = np.flatnonzero(rough >= max(least - 1e-9, -2.0))
            # Summed row by row, so that equal vectors score equally to the last bit.
            score = (x[near] * q).sum(axis=1) / (size[near] * norm)
            first = np.lexsort((ids[near], -score))[:k]
            out[0] += [query] * len(first)
            out[1].append(ids[near][first])
            out[2].append(score[first])
    gather = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    return pa.table({"query_id": pa.array(out[0], pa.int64()), "vec_id": pa.array(gather(out[1], np.int64), pa.int64()),
                     "score": pa.array(gather(out[2], np.float64), pa.float64())})


def _search(queries: DataFrame, rows: DataFrame, k: int, tables: int, probes: int) -> DataFrame:
    cell = ["dim", "tbl", "cell"]
    index = _hashed(rows, tables, 1)
    sizes = index.groupBy(*cell).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    index = index.join(sizes, cell).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).drop("blocks")
    asked = (_hashed(queries, tables, probes).join(sizes, cell)
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks"))
    key = [*cell, "block"]
    found = asked.groupBy(*key).cogroup(index.groupBy(*key)).applyInArrow(
        lambda q, r: _best(q, r, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_neighbours(queries: DataFrame, rows: DataFrame, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding", tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """Return query_id, rank (from 1), vec_id and score: the k nearest rows found for each query.

    A query never finds the row of its own id.  Equal scores rank by smaller
    id.  Vectors that are null, zero or hold a null or non-finite number take
    no part, nor do rows without an id; vectors compare only with those of
    their own length.  A query that finds fewer than k rows in its cells is
    asked again in all cells, so it gets every candidate if there are fewer.
    """
    prepare_workers(rows.sparkSession)

    def sound(df):
        vector = F.col(vector_col).cast("array<double>")
        return df.where(F.col(id_col).isNotNull() & usable(vector)).select(
            F.col(id_col).cast("long").alias("id"), vector.alias("vector"))

    queries, rows = sound(queries), sound(rows)
    found = _search(queries, rows, k, tables, probes).checkpoint()
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = queries.join(full, "id", "left_anti").checkpoint()
    if short.isEmpty():
        return found
    again = _search(short, rows, k, 1, 1 << 30)
    return found.join(short.select(F.col("id").alias("query_id")).distinct(), "query_id", "left_anti").unionByName(again)
