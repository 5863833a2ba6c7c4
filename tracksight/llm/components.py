"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksight.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns a, b) with the smallest node it can reach.

    Alternates two star contractions: every node first hangs its larger
    neighbours, then its smaller ones, on the smallest node it knows.  Each
    round shuffles edges by one end, combines minima before the shuffle and
    writes the shrunken graph to the session's checkpoint folder; the number
    of rounds grows with the logarithm of the longest path.

    Returns node and component.  Edges with a null end and loops are ignored;
    an empty table gives an empty result.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    graph = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while True:
        state = graph.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return (graph.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(graph.select("b", "b")).distinct())
        seen = state
        graph = _small_star(_large_star(graph)).distinct().checkpoint()


def _large_star(graph: DataFrame) -> DataFrame:
    both = graph.union(graph.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    return (both.join(least, "a").where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b")))


def _small_star(graph: DataFrame) -> DataFrame:
    least = graph.groupBy("a").agg(F.min("b").alias("m"))
    moved = graph.join(least, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least)
