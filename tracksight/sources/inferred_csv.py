"""CSV files whose columns get their types from all of their values.

Files are rows of a binary table.  Columns are matched by header name, so files
may order or leave out columns.  Every file is parsed once into cells by column
name; one aggregate over them finds each column's type, as the widest kind of
text it holds, and the cells are then written as one typed table.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tracksight.operators.parallel import spread_groups
from tracksight.sources.exports import MISSING_TOKENS

WHOLE = r"^-?[0-9]+$"
DECIMAL = r"^-?[0-9]+\.[0-9]+$"
#: Column types in the order in which they take in more kinds of values.
TYPES = ("bigint", "double", "string")
REPORT_SCHEMA = "column_name string, data_type string, present bigint, missing bigint"
_CELLS = "file_path string, line_no bigint, cells map<string,string>"


def _parse(path: str, content: bytes) -> Iterator[tuple[str, int, list[tuple[str, str | None]]]]:
    records = csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
    header = next(records, [])
    if len(set(header)) != len(header):
        raise ValueError(f"{path}: the header names a column twice")
    for number, fields in enumerate(records, start=1):
        if len(fields) > len(header):
            raise ValueError(f"{path}: data line {number} has {len(fields)} fields, the header {len(header)}")
        cells = [None if field in MISSING_TOKENS else field for field in fields]
        if any(cell is not None for cell in cells):
            yield path, number, list(zip(header, cells))


def _headers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        headers = [next(csv.reader(io.StringIO(content.as_py().decode("utf-8-sig"), newline="")), []) for content in batch.column(0)]
        places = dict.fromkeys((place, name) for header in headers for place, name in enumerate(header))
        yield pa.RecordBatch.from_pydict({"place": pa.array([p for p, _ in places], pa.int32()),
                                          "name": pa.array([n for _, n in places], pa.string())})


def _cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.map_(pa.string(), pa.string())
    for batch in batches:
        for path, content in zip(*(column.to_pylist() for column in batch.columns)):
            rows = list(_parse(path, content))
            if rows:
                paths, numbers, cells = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array(paths), pa.array(numbers), pa.array(cells, kind)],
                                                 names=["file_path", "line_no", "cells"])


def scan_csv_inferred(files: DataFrame, root: str, path_col: str = "file_path",
                      content_col: str = "content") -> tuple[DataFrame, DataFrame]:
    """The lines of all CSV files as one typed table, and a report of its columns.

    A column is ``bigint`` if all its values are whole numbers, ``double`` if
    they are whole or decimal numbers or there are none, else ``string``; dates
    stay text.  Whole numbers that do not fit 64 bits make a column ``double``.
    Empty fields and the usual tokens for missing values are null.  A line with
    too few fields misses its last ones; lines without any value are dropped.
    A line with too many fields fails the job with its file and number.

    The table, written under ``root``, has the file path and line number beside
    the columns.  The report has each column's name, type, and numbers of
    present and missing values.
    """
    spark = files.sparkSession
    contents = spread_groups(files.select(F.col(path_col).alias("file_path"), F.col(content_col).alias("content")), "file_path")
    contents.mapInArrow(_cells, _CELLS).write.parquet(f"{root}/cells")
    cells = spark.read.parquet(f"{root}/cells")
    # A column without any cell is known from headers alone; their width bounds what is collected.
    headers = files.select(content_col).mapInArrow(_headers, "place int, name string")
    names = [r.name for r in headers.groupBy("name").agg(F.min("place").alias("place")).orderBy("place", "name").collect()]
    if not names:
        return cells.select("file_path", "line_no"), spark.createDataFrame([], REPORT_SCHEMA)

    values = [F.try_element_at("cells", F.lit(name)) for name in names]
    kind = lambda v: F.when(v.rlike(WHOLE) & v.try_cast("bigint").isNotNull(), 0).when(
        v.rlike(WHOLE) | v.rlike(DECIMAL), 1).when(v.isNotNull(), 2)
    found = cells.agg(F.count("*"), *[F.count(v) for v in values], *[F.max(kind(v)) for v in values]).first()
    present, kinds = found[1: len(names) + 1], found[len(names) + 1:]
    types = [TYPES[1 if k is None else k] for k in kinds]
    cells.select("file_path", "line_no", *[v.cast(t).alias(name) for v, t, name in zip(values, types, names)]) \
        .write.parquet(f"{root}/table")
    report = [(name, t, n, found[0] - n) for name, t, n in zip(names, types, present)]
    return spark.read.parquet(f"{root}/table"), spark.createDataFrame(report, REPORT_SCHEMA)
