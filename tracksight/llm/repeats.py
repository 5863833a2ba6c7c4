"""Remove passages that occur more than once anywhere in a corpus, exact to the byte.

A passage counts from 200 bytes on.  Sorting every suffix of a corpus is out
of reach, so the suffixes are merged only where texts can agree:

1. Each 200-byte window picks an anchor, the 16 bytes with the lowest hash
   among its first 150 positions.  Equal windows pick the same anchor, about
   every 75 bytes of text have one, and a window holds at least the 51 bytes
   from its anchor on.  Anchors whose 51 bytes are unique drop out.
2. Anchors whose windows all have a double, such as those inside a copied
   text, are settled by counting.
3. At the edges of repeated passages the surroundings of the anchors are
   merged (see ``suffix_merge``), which says for each byte whether the window
   from there repeats.

An anchor passage with more distinct surroundings than fit one task is
settled by counting the hashes of its windows instead; that is exact as well
and spreads over all tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracksight.llm.suffix_merge import repeated_starts
from tracksight.llm.textbytes import SpanHasher, mix, pieces, prepare_workers, ragged_index, utf8, written

LENGTH = 200
SPREAD = 150
GRAM = 16
PASSAGE = LENGTH - SPREAD + 1
MERGED_ROWS = 50_000
_REACH = LENGTH - PASSAGE
_WIDTH = -(-_REACH // 8) * 8


def find_anchors(data: np.ndarray, offsets: np.ndarray, span: SpanHasher):
    """Anchors of the windows of a piece: position, first and last window start, and row."""
    n = len(data)
    if n < LENGTH:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    grams = mix((span.sums[GRAM:] - span.sums[:-GRAM]) * span._inverse[: n - GRAM + 1])
    lowest = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while width < SPREAD:
        step = min(width, SPREAD - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    starts = ragged_index(offsets[:-1], np.maximum(np.diff(offsets) - LENGTH + 1, 0))
    anchor = (lowest[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts))[: len(first)] - 1
    return anchor[first], starts[first], starts[last], np.searchsorted(offsets, starts[first], "right") - 1


def _anchor_rows(texts: DataFrame) -> DataFrame:
    """One row per anchor: hashes of its passage and of all its windows together, and where it is."""

    def run(batches):
        for batch in batches:
            keys = batch.column(0).to_numpy()
            data, offsets = utf8(batch.column(1))
            for i, j in pieces(offsets):
                part, at = data[offsets[i]: offsets[j]], offsets[i: j + 1] - offsets[i]
                span = SpanHasher(part)
                anchor, low, high, row = find_anchors(part, at, span)
                if len(anchor):
                    around = mix(span(low, high + LENGTH) + (anchor - low).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(span(anchor, anchor + PASSAGE).view(np.int64)), pa.array(around.view(np.int64)),
                        pa.array(keys[i:j][row]), pa.array((anchor - at[row]).astype(np.int32)),
                        pa.array((anchor - low).astype(np.int16)), pa.array((anchor - high).astype(np.int16))],
                        names=["passage", "around", "key", "anchor", "most", "least"])

    return texts.select("key", "text").mapInArrow(
        run, "passage long, around long, key long, anchor int, most short, least short")


def _surroundings(asked: DataFrame) -> DataFrame:
    """The bytes around each anchor that was asked for, or the hashes of its windows."""
    fields = "passage long, key long, anchor int, most short, least short, before binary, after binary, windows array<long>"

    def run(batches):
        for batch in batches:
            out = []
            for key, text, anchors in zip(batch["key"].to_pylist(), batch["text"], batch["anchors"].to_pylist()):
                raw = text.as_buffer().to_pybytes()
                span = None
                for a in anchors:
                    at, most, least = a["anchor"], a["most"], a["least"]
                    before = after = windows = None
                    if a["spread"]:
                        span = span or SpanHasher(np.frombuffer(raw, np.uint8))
                        starts = at - np.arange(least, most + 1)
                        windows = span(starts, starts + LENGTH).view(np.int64).tolist()
                    else:
                        before, after = raw[at - most: at][::-1], raw[at + PASSAGE: at - least + LENGTH]
                    out.append((a["passage"], key, at, most, least, before, after, windows))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (
                    pa.int64(), pa.int64(), pa.int32(), pa.int16(), pa.int16(), pa.binary(), pa.binary(),
                    pa.list_(pa.int64())))], names=[f.split()[0] for f in fields.split(", ")])

    return asked.mapInArrow(run, fields)


def _matrix(column: pa.Array) -> np.ndarray:
    data, offsets = utf8(column)
    sizes = np.diff(offsets)
    out = np.zeros((len(sizes), _WIDTH), np.uint8)
    out[np.repeat(np.arange(len(sizes)), sizes), ragged_index(np.zeros(len(sizes), np.int64), sizes)] = data
    return out


def _merged_spans(table: pa.Table) -> pa.RecordBatch:
    """Repeated byte ranges of rows that hold all surroundings of their passages."""
    column = lambda name: table[name].combine_chunks()
    anchor = column("anchor").to_numpy().astype(np.int64)
    flags = repeated_starts(column("passage").to_numpy(), _matrix(column("before")), _matrix(column("after")),
                            column("least").to_numpy().astype(np.int64), column("most").to_numpy().astype(np.int64), _REACH)
    edges = np.diff(np.pad(flags, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, nearest = np.nonzero(edges == 1)
    farthest = np.nonzero(edges == -1)[1] - 1
    return pa.RecordBatch.from_arrays([
        pa.array(column("key").to_numpy()[row]), pa.array((anchor[row] - farthest).astype(np.int32)),
        pa.array((anchor[row] - nearest + LENGTH).astype(np.int32))], names=["key", "start", "end"])


def _merge(rows: DataFrame) -> DataFrame:
    """Merge the surroundings passage by passage, as many passages at a time as fit a bounded table."""

    def run(batches):
        held: list[pa.Table] = []
        size = 0
        for batch in batches:
            held.append(pa.Table.from_batches([batch]))
            size += len(batch)
            if size >= MERGED_ROWS:
                table = pa.concat_tables(held)
                passage = table["passage"].to_numpy()
                whole = int(np.searchsorted(passage, passage[-1]))  # the last passage may go on
                if whole:
                    yield _merged_spans(table.slice(0, whole))
                held, size = [table.slice(whole)], len(table) - whole
        if size:
            yield _merged_spans(pa.concat_tables(held))

    return (rows.drop("windows").repartition("passage").sortWithinPartitions("passage")
            .mapInArrow(run, "key long, start int, end int"))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """key and spans: the byte ranges (start, end) of each text that repeat; ranges may overlap.

    ``texts`` has key and text, a key being equal only for equal texts.
    """
    prepare_workers(texts.sparkSession)
    anchors = _anchor_rows(texts)
    # Written first, as Spark splits a common passage only in joins of plain tables.
    shared = written(anchors.groupBy("passage").agg(F.count("*").alias("n")).where("n > 1").select("passage"),
                     "shared_passages")
    candidates = written(anchors.join(shared, "passage"), "shared_anchors")
    place = F.struct("key", "anchor", "most", "least")
    distinct = written(candidates.groupBy("passage", "around").agg(F.count("*").alias("n"), F.min(place).alias("place")),
                       "distinct_anchors")
    copied = distinct.where("n > 1").select("passage", "around")
    inner = candidates.join(copied, ["passage", "around"]).select(
        "key", (F.col("anchor") - F.col("most")).alias("start"), (F.col("anchor") - F.col("least") + LENGTH).alias("end"))

    mixed = distinct.groupBy("passage").agg(F.count("*").alias("kinds"), F.min("n").alias("fewest"))
    edges = distinct.join(mixed.where("kinds > 1 and fewest = 1"), "passage").select(
        "place.*", "passage", (F.col("kinds") > MERGED_ROWS).alias("spread"))
    asked = edges.groupBy("key").agg(F.collect_list(
        F.struct("anchor", "most", "least", "passage", "spread")).alias("anchors"))
    around = written(_surroundings(texts.dropDuplicates(["key"]).join(asked, "key")), "anchor_surroundings")
    merged = _merge(around.where("windows is null"))

    single = around.where("windows is not null").select(
        "key", "passage", F.col("anchor").alias("at"), "least", F.posexplode("windows").alias("i", "window"))
    double = single.groupBy("passage", "window").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    start = (F.col("at") - F.col("least") - F.col("i")).cast("int")
    counted = single.join(double, ["passage", "window"]).select("key", start.alias("start"), (start + LENGTH).alias("end"))
    return inner.union(merged).union(counted).groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def _cut(raw: np.ndarray, spans) -> tuple[np.ndarray, int]:
    """The bytes outside all spans, and the number of stretches taken out."""
    change = np.zeros(len(raw) + 1, np.int32)
    np.add.at(change, spans.field("start").to_numpy(), 1)
    np.add.at(change, spans.field("end").to_numpy(), -1)
    inside = np.cumsum(change) > 0
    return raw[~inside[:-1]], int(np.count_nonzero(inside[1:] & ~inside[:-1]) + inside[0])


def _cut_rows(df: DataFrame, id_col: str, text_col: str, schema: T.StructType, finish) -> DataFrame:
    """Rows of ``schema``: ``finish`` makes their columns from a batch of ``df``, its kept bytes and its counts.

    It runs where the texts are cut, as a second pass would keep another Python
    worker, with a batch of its own, for every task.
    """
    fields = df.schema.fields
    keyed = df.withColumn("_key", F.xxhash64(F.col(id_col), F.col(text_col)))
    spans = repeated_spans(keyed.select(F.col("_key").alias("key"), F.coalesce(text_col, F.lit("")).alias("text")))
    rows = keyed.join(spans.withColumnsRenamed({"key": "_key", "spans": "_spans"}), "_key", "left").select(
        *[f"`{f.name}`" for f in fields], "_spans")
    at = [f.name for f in fields].index(text_col)

    def run(batches):
        for batch in batches:
            data, offsets = utf8(batch.column(at))
            kept, counts = [], []
            for i, found in enumerate(batch.column(len(fields))):
                raw = data[offsets[i]: offsets[i + 1]]
                left, stretches = _cut(raw, found.values) if found.is_valid else (raw, 0)
                kept.append(left.tobytes())
                counts.append((len(raw), len(raw) - len(left), stretches))
            yield pa.RecordBatch.from_arrays(finish(batch.columns[:-1], kept, counts), names=schema.names)

    return rows.mapInArrow(run, schema)


def cut_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add kept_bytes, n_bytes, n_removed and n_spans to every row; other columns stay.

    Each byte of a 200-byte string that also starts elsewhere, in the same
    text or another, is removed; repeated rows count as documents of their
    own, so both lose what they share.  A null text is empty.  Existing
    columns of the new names give way.
    """
    new = [T.StructField("kept_bytes", T.BinaryType()), *[T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans")]]
    fields = [f for f in df.schema.fields if f.name.lower() not in {x.name for x in new}]

    def finish(columns, kept, counts):
        return [*columns, pa.array(kept, pa.binary()), *([pa.array(c, pa.int64()) for c in zip(*counts)] or [pa.array([], pa.int64())] * 3)]

    return _cut_rows(df.select(*[f"`{f.name}`" for f in fields]), id_col, text_col, T.StructType([*fields, *new]), finish)


def remove_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``df`` with repeated passages cut out of its texts.

    A character of which only some bytes were repeated goes as a whole.  Null
    texts stay null.
    """
    at = df.columns.index(text_col)

    def finish(columns, kept, counts):
        texts = [left.decode(errors="ignore") if text.is_valid else None for text, left in zip(columns[at], kept)]
        return [*columns[:at], pa.array(texts, pa.string()), *columns[at + 1:]]

    return _cut_rows(df, id_col, text_col, df.schema, finish)
