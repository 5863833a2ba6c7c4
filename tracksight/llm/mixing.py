"""Mix sources to target weights in an order that keeps every prefix on target.

Each source's documents are dealt into blocks of equal amounts of text.  By
proportionate-fair scheduling, block number j of a source with weight w is
released at slot floor((j - 1) / w) and due by slot ceil(j / w); in each slot
the released block with the earliest deadline goes next.  At any point of the
mix each source is then less than one block away from its share.

Weights are taken exactly, as fractions.  The schedule covers all blocks with
one number each, so it stays small next to the corpus.  Every document
appears once.  When a source runs out, its slots stay empty and the others go
on in the proportions of their weights.
"""

from __future__ import annotations

import heapq
from array import array
from fractions import Fraction
from math import lcm

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracksight.llm.textbytes import with_own_columns, written

BLOCK_CHARS = 1_000_000
CELLS = 16
_PART = 4096
_SEED = 20_011


def fair_slots(weights: dict, blocks: dict) -> dict[object, array]:
    """The slot of each block of each source, in block order.

    Of equal deadlines, the heavier source goes first.  Sources of weight 0
    have no share while others last; they follow at the end, in equal shares.
    """
    exact = {s: Fraction(w) for s, w in weights.items() if w > 0}
    scale = lcm(*[w.denominator for w in exact.values()])
    parts = {s: int(w * scale) for s, w in exact.items()}
    total = sum(parts.values())
    order = sorted(parts, key=lambda s: (-parts[s], str(s)))
    slots = {s: array("q") for s in weights}
    waiting = [(0, i) for i in range(len(order))]
    ready: list = []
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, i = heapq.heappop(waiting)
            s = order[i]
            heapq.heappush(ready, (-(-(len(slots[s]) + 1) * total // parts[s]), i))
        _, i = heapq.heappop(ready)
        s = order[i]
        slots[s].append(slot)
        slot += 1
        if len(slots[s]) < blocks[s]:
            heapq.heappush(waiting, (len(slots[s]) * total // parts[s], i))
    if rest := {s: 1 for s in weights if s not in parts}:
        for s, own in fair_slots(rest, blocks).items():
            slots[s].extend(slot + k for k in own)
    return slots


def tempered_weights(sizes: dict, exponent: float = 0.5) -> dict:
    """Weights between each source's own share (exponent 1) and equal shares (exponent 0)."""
    return {s: max(n, 1) ** exponent for s, n in sizes.items()}


def _source(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def source_sizes(df: DataFrame, source_col: str = "source", text_col: str = "text") -> dict:
    """Characters of each source; one row per source reaches Spark's driver."""
    size = F.coalesce(F.length(text_col), F.lit(0))
    return {r["s"]: r["n"] for r in df.groupBy(_source(source_col).alias("s")).agg(F.sum(size).alias("n")).collect()}


def schedule(df: DataFrame, weights: dict | None = None, id_col: str = "doc_id", source_col: str = "source",
             text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Add mix_block (from 1) and mix_slot to every row; all columns stay.

    ``weights`` maps sources to their share; by default shares follow the
    square root of the sources' sizes.  A source without a weight of its own
    gets the smallest given.  A null source is a source named ''.  Existing
    columns of the two names give way.

    A hash of its id puts a document into one of the source's cells, several
    for each block.  Running totals of the cells' text then say where blocks
    end, so only sums per cell are shuffled, and a source's text never strays
    from its blocks by more than a cell.  A text longer than a block takes the
    place of several.
    """
    sizes = source_sizes(df, source_col, text_col)
    df = df.drop("mix_block", "mix_slot")
    if not sizes:
        return df.withColumns({"mix_block": F.lit(0).cast("long"), "mix_slot": F.lit(0).cast("long")})
    given = weights or tempered_weights(sizes)
    blocks = {s: max(1, -(-n // block_chars)) for s, n in sizes.items()}
    slots = fair_slots({s: given.get(s, min(given.values())) for s in sizes}, blocks)
    spark, cell = df.sparkSession, ["_mix_source", "_mix_cell"]
    sources = spark.createDataFrame([(s, n * CELLS) for s, n in blocks.items()], "_mix_source string, _mix_cells long")
    plan = spark.createDataFrame([(s, own.tolist()) for s, own in slots.items()], "_mix_source string, slots array<long>")

    # One row per source, all of which the driver has just named.
    dealt = (df.join(F.broadcast(sources), _source(source_col) == F.col("_mix_source"))
             .withColumn("_mix_cell", F.pmod(F.xxhash64(F.col(id_col), F.lit(_SEED)), "_mix_cells")).drop("_mix_cells"))
    cells = (dealt.groupBy(*cell).agg(F.sum(F.coalesce(F.length(text_col), F.lit(0))).alias("n"))
             .withColumn("part", F.floor(F.col("_mix_cell") / _PART)))
    parts = cells.groupBy("_mix_source", "part").agg(F.sum("n").alias("whole"))
    earlier = Window.partitionBy("_mix_source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_mix_source", "part", F.coalesce(F.sum("whole").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("_mix_source", "part").orderBy("_mix_cell").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("offset") + F.coalesce(F.sum("n").over(inside), F.lit(0))
    # A cell without text at the end of a block still belongs to it.
    block = F.least(F.floor(before / block_chars) + 1, F.ceil(F.greatest(before + F.col("n"), F.lit(1)) / block_chars))
    placed = cells.join(parts, ["_mix_source", "part"]).select(*cell, block.alias("mix_block"))
    slot = plan.select("_mix_source", F.posexplode("slots").alias("at", "mix_slot")).select(
        "_mix_source", (F.col("at") + 1).cast("long").alias("mix_block"), "mix_slot")
    # Written, so that Spark knows the size of the table when it chooses how to join the texts with it.
    placed = written(placed.join(slot, ["_mix_source", "mix_block"]).select(*cell, "mix_block", "mix_slot"), "mix_cells")
    return dealt.join(placed, cell).drop(*cell)


def mix_order(id_col: str = "doc_id") -> list[Column]:
    """What to sort scheduled rows by: their slot, then a hash of their id."""
    return [F.col("mix_slot"), F.xxhash64(F.col(id_col)), F.col(id_col)]


def in_mix_order(df: DataFrame, weights: dict | None = None, id_col: str = "doc_id", source_col: str = "source",
                 text_col: str = "text") -> DataFrame:
    """The rows of ``df`` sorted into the mix: partition by partition, slot by slot.

    Written out, part files in name order are the training order.  Spark reads
    files back in another order, so a reader that needs the mix takes the
    slots from ``schedule`` and sorts by ``mix_order``.
    """
    return with_own_columns(df, ("mix_block", "mix_slot"), lambda rows: schedule(
        rows, weights, id_col, source_col, text_col).orderBy(*mix_order(id_col)))
