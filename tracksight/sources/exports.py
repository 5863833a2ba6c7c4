"""CSV exports of the monthly account panel, one file per row of a binary table.

Headers use the exporter's names (``ID``, ``ActiveDate``, ..., with slashes in
some); each maps to the panel column in the same position.  Tasks split the
file text into lines and fields with CSV quoting; typing, missing-value
tokens and date parsing then run as Spark expressions.  A line with the wrong
number of fields, a date text that does not parse or a number that does not
parse goes to quarantine with its file and line number.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tracksight.operators.panel import DATE_FORMATS, NUMERIC_COLUMNS, PANEL_COLUMNS
from tracksight.operators.parallel import spread_groups
from tracksight.sources.incremental import ingest_new, read_committed

#: Cell texts that mean "missing" in the exports.
MISSING_TOKENS = ("NA", "NaN", "nan", "null", "N/A", "")
FIELDS_SCHEMA = "file_path string, line_no bigint, fields array<string>, line string"
QUARANTINE_SCHEMA = "file_path string, line_no bigint, error string, line string"


def panel_schema() -> str:
    types = {c: "timestamp_ntz" for c in DATE_FORMATS}
    types.update({c: "double" for c in NUMERIC_COLUMNS})
    cols = ", ".join(f"{c} {types.get(c, 'string')}" for c in PANEL_COLUMNS)
    return f"file_path string, line_no bigint, {cols}"


def split_export(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for path, content in zip(pdf["file_path"], pdf["content"]):
            text = bytes(content).decode("utf-8-sig", errors="replace")
            lines = text.split("\n")
            if lines and lines[-1] == "":
                lines.pop()
            for no, line in enumerate(lines[1:], start=1):
                line = line[:-1] if line.endswith("\r") else line
                fields = next(csv.reader([line]), [])
                if all(f == "" for f in fields):
                    continue
                out.append((path, no, fields, line))
        yield pd.DataFrame(out, columns=["file_path", "line_no", "fields", "line"])


def export_fields(exports: DataFrame) -> DataFrame:
    """Non-blank data lines of every export file as arrays of field texts."""
    files = spread_groups(exports.select("file_path", "content"), "file_path")
    return files.mapInPandas(split_export, FIELDS_SCHEMA)


def _cell(i: int) -> Column:
    raw = F.col("fields")[i]
    return F.when(raw.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(raw)


def type_export_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed panel rows, quarantined lines) from field arrays."""
    n = len(PANEL_COLUMNS)
    checks: list[Column] = []
    values: dict[str, Column] = {}
    for i, name in enumerate(PANEL_COLUMNS):
        cell = _cell(i)
        if name in DATE_FORMATS:
            fmt = F.lit(DATE_FORMATS[name])
            ok = cell.isNull() | F.try_to_timestamp(cell, fmt).isNotNull()
            checks.append(F.when(~ok, F.lit(f"bad date in {name}")))
            values[name] = F.when(cell.isNotNull() & ok, F.to_timestamp_ntz(cell, fmt))
        elif name in NUMERIC_COLUMNS:
            num = cell.try_cast("double")
            checks.append(F.when(cell.isNotNull() & num.isNull(), F.lit(f"bad number in {name}")))
            values[name] = num
        else:
            values[name] = cell
    count_error = F.when(F.size("fields") != n,
                         F.concat(F.lit(f"expected {n} fields, found "),
                                  F.size("fields").cast("string")))
    error = F.coalesce(count_error, F.when(F.size("fields") == n, F.coalesce(*checks)))
    flagged = lines.withColumn("error", error)
    good = flagged.where(F.col("error").isNull()).select(
        "file_path", "line_no", *[values[c].alias(c) for c in PANEL_COLUMNS])
    bad = flagged.where(F.col("error").isNotNull()).select("file_path", "line_no", "error", "line")
    return good, bad


def ingest_snapshot_exports(spark: SparkSession, exports: DataFrame, root: str) -> DataFrame:
    """Ingest export files not seen before into ``root``; return the typed panel."""

    def process(todo: DataFrame) -> dict[str, DataFrame]:
        good, bad = type_export_lines(export_fields(todo))
        return {"panel": good, "quarantine": bad}

    ingest_new(spark, root, exports.select("file_path", "content"), ["file_path"], process)
    return read_committed(spark, root, "panel", panel_schema())


def quarantined_export_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_committed(spark, root, "quarantine", QUARANTINE_SCHEMA)
