"""Zipped CSV request logs: one archive per row of a binary table.

Each archive holds one CSV file with the header ``Timestamp,User,Route``.
Spark's CSV reader cannot open zip archives, so the archives are unpacked in
``mapInPandas``: each task opens the archives of its partition and emits one
row per data line.  Splitting a line into fields honours CSV quoting
(double quotes, doubled inside), which a plain split on commas would not.
"""

from __future__ import annotations

import csv
import hashlib
import io
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tracksight.operators.parallel import spread_groups
from tracksight.sources.incremental import ingest_new, read_committed

LINE_SCHEMA = ("archive_path string, digest string, line_no bigint, ts_sec bigint, "
               "user_id string, route string, error string, line string")
REQUEST_SCHEMA = "archive_path string, line_no bigint, ts_sec bigint, user_id string, route string"
QUARANTINE_SCHEMA = "archive_path string, line_no bigint, error string, line string"
_NUMBER = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)")


def split_lines(text: str) -> list[str]:
    """Lines ending in LF or CRLF; a final line terminator does not start a line."""
    lines = text.split("\n")
    if lines and lines[-1] == "":
        lines.pop()
    return [ln[:-1] if ln.endswith("\r") else ln for ln in lines]


def csv_fields(line: str) -> list[str]:
    return next(csv.reader([line]), [])


def parse_request_line(line: str) -> tuple[int | None, str | None, str | None, str | None]:
    """(ts_sec, user, route, error) of one data line."""
    fields = csv_fields(line)
    if len(fields) != 3:
        return None, None, None, f"expected 3 fields, found {len(fields)}"
    ts, user, route = fields
    if not _NUMBER.fullmatch(ts):
        return None, None, None, "Timestamp is not a number"
    return int(Decimal(ts)), user or None, route or None, None


def unpack_archives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for path, content in zip(pdf["archive_path"], pdf["content"]):
            blob = bytes(content)
            digest = hashlib.sha256(blob).hexdigest()
            with zipfile.ZipFile(io.BytesIO(blob)) as zf:
                member = zf.namelist()[0]
                text = zf.read(member).decode("utf-8", errors="replace")
            for no, line in enumerate(split_lines(text)[1:], start=1):
                ts, user, route, err = parse_request_line(line)
                out.append((path, digest, no, ts, user, route, err, line if err else None))
        yield pd.DataFrame(out, columns=[c.split()[0] for c in LINE_SCHEMA.split(", ")])


def archive_lines(archives: DataFrame) -> DataFrame:
    """Every data line of every archive, parsed or with the reason it failed.

    An archive listed twice with identical content yields identical lines;
    they are kept once per (path, content digest, line number).
    """
    blobs = spread_groups(archives.select("archive_path", "content"), "archive_path")
    lines = blobs.mapInPandas(unpack_archives, LINE_SCHEMA)
    return lines.dropDuplicates(["archive_path", "digest", "line_no"])


def ingest_request_archives(spark: SparkSession, archives: DataFrame, root: str) -> DataFrame:
    """Ingest archives not seen before into ``root``; return all typed request rows.

    New archives are those whose (path, content digest) is in no committed
    run.  Unparseable lines go to the ``quarantine`` table with their path,
    line number and reason.
    """
    keyed = archives.withColumn("digest", F.sha2(F.col("content"), 256))

    def process(todo: DataFrame) -> dict[str, DataFrame]:
        lines = archive_lines(todo)
        return {
            "requests": lines.where(F.col("error").isNull()).select(
                "archive_path", "line_no", "ts_sec", "user_id", "route"),
            "quarantine": lines.where(F.col("error").isNotNull()).select(
                "archive_path", "line_no", "error", "line"),
        }

    ingest_new(spark, root, keyed.select("archive_path", "digest", "content"),
               ["archive_path", "digest"], process)
    return read_committed(spark, root, "requests", REQUEST_SCHEMA)


def quarantined_archive_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_committed(spark, root, "quarantine", QUARANTINE_SCHEMA)
