"""Whole texts as byte arrays: the shared ground of the text operators.

Arrow already holds a batch of texts as one run of UTF-8 bytes plus offsets,
so the operators compute on those arrays instead of on Python strings.  Work
goes in pieces of about a megabyte that end at document boundaries, which
bounds a task's memory whatever the size of the Arrow batch; a single longer
text is one piece of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tracksight.session import fresh_workspace, ship_library

PIECE_BYTES = 1 << 20
BATCH_ROWS = 500
LONG_SPAN = 512
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 2**64)
_BYTE_CODES = np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93) ^ np.uint64(0x2545F4914F6CDD1D)

# One text piece in, one array per result column out (numpy or Arrow).
PieceFn = Callable[[np.ndarray, np.ndarray], Sequence]


def prepare_workers(spark: SparkSession) -> None:
    """Make the package importable in Python workers, and hand them texts in small batches.

    Spark sends rows to Python in batches of up to 10,000, which may be
    hundreds of megabytes of text.  A smaller setting of the session stays.
    """
    ship_library(spark)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= BATCH_ROWS:
        spark.conf.set(key, str(BATCH_ROWS))


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows as a table in the shared workspace, for results that later steps read again.

    Spark keeps the shuffle files of a finished step until its driver happens
    to collect garbage.  The table replaces them, so they go at once.
    """
    spark, key = df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    path, before = fresh_workspace(spark, name), spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(key, before)
    return spark.read.schema(df.schema).parquet(path)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets (length rows + 1) of a string or binary column; null counts as empty."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[column.offset: column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]: at[-1]], at - at[0]


def pieces(offsets: np.ndarray, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes each, or of one longer row."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), rows)
        yield row, end
        row = end


def append_columns(df: DataFrame, text_col: str, fields: list[T.StructField],
                   make: Callable[[], PieceFn]) -> DataFrame:
    """Add result columns computed from each row's whole text, in one pass without a shuffle.

    ``make`` runs once per task and returns the function applied to each
    piece.  An input column that has the name of a result column gives way
    to it.
    """
    new = {f.name.lower() for f in fields}
    if text_col.lower() in new:
        raise ValueError(f"a result column would replace the text column {text_col!r}")
    kept = [f for f in df.schema.fields if f.name.lower() not in new]
    df = df.select(*[df[f"`{f.name}`"] for f in kept])
    at = [f.name for f in kept].index(text_col)
    prepare_workers(df.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            data, offsets = utf8(batch.column(at))
            parts = [apply(data[offsets[i]: offsets[j]], offsets[i: j + 1] - offsets[i])
                     for i, j in pieces(offsets)]
            if not parts:
                continue
            columns = [pa.concat_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in column])
                       for column in zip(*parts)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns],
                                             names=[*batch.schema.names, *[f.name for f in fields]])

    return df.mapInArrow(run, T.StructType([*kept, *fields]))


def with_own_columns(df: DataFrame, added: Iterable[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The columns of ``df`` after a step whose working columns, ``added``, may have names that ``df`` uses too."""
    aside = {c: f"_own_{c}" for c in df.columns if c.lower() in set(added)}
    done = step(df.withColumnsRenamed(aside))
    return done.select(*[done[f"`{aside.get(c, c)}`"].alias(c) for c in df.columns])


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of UTF-8 bytes, and the byte position each one starts at."""
    if not len(data) or data.max() < 0x80:
        return data.astype(np.uint32), np.arange(len(data))
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    head = data[lead]
    points = head.astype(np.uint32)
    for low, high, extra, mask in ((0xC0, 0xE0, 1, 0x1F), (0xE0, 0xF0, 2, 0x0F), (0xF0, 0x100, 3, 0x07)):
        at = np.flatnonzero((head >= low) & (head < high)) if high < 0x100 else np.flatnonzero(head >= low)
        if len(at):
            value = points[at] & mask
            for k in range(1, extra + 1):
                value = (value << 6) | (data[np.minimum(lead[at] + k, len(data) - 1)] & 0x3F)
            points[at] = value
    return points, lead


class SpanHasher:
    """64-bit hashes of any byte spans of one piece; equal spans hash equally wherever they start.

    Up to 512 bytes a hash takes constant time, from a polynomial prefix sum
    modulo 2**64 over scrambled byte values.  From about a thousand bytes on,
    such sums agree for some texts of regular patterns, so longer spans are
    hashed from their bytes.
    """

    _power = _inverse = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        if len(SpanHasher._power) < n:
            size = max(n, PIECE_BYTES + 1)
            for name, base in (("_power", _BASE), ("_inverse", _INVERSE)):
                table = np.full(size, base, np.uint64)
                table[0] = 1
                setattr(SpanHasher, name, np.multiply.accumulate(table))
        self.data = data
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(_BYTE_CODES[data] * self._power[: n - 1], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        h = mix((self.sums[ends] - self.sums[starts]) * self._inverse[starts])
        for k in np.flatnonzero(ends - starts > LONG_SPAN):
            h[k] = xxhash.xxh3_64_intdigest(self.data[starts[k]: ends[k]])
        return h


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def ragged_index(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of the runs ``starts[i] .. starts[i] + lengths[i]``, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def words(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of the words of a piece, and the first word of each row (rows + 1).

    ``separator`` is a table of 256 flags; words are maximal runs of other
    bytes and never span two rows.
    """
    inside = ~separator[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[first] = inside[first]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[first[1:] - 1] = inside[first[1:] - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i]:bounds[i + 1]]`` for each row i, 0 for an empty run."""
    sums = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
