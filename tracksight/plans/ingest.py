"""Ingestion jobs: zipped request logs and CSV panel exports.

Both keep their state under the session workspace, one folder per data
folder, so running a job again ingests only archives or files it has not
committed before and returns the whole ingested table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tracksight.session import fresh_workspace, workspace
from tracksight.sources.archives import ingest_request_archives
from tracksight.sources.exports import ingest_snapshot_exports
from tracksight.sources.inferred_csv import scan_csv_inferred
from tracksight.sources.parquet import read_table

#: Bumped when parsing rules change, so earlier ingestions are not mixed in.
FORMAT_VERSION = 1


def _root(spark: SparkSession, name: str, data_dir: str) -> str:
    tag = hashlib.sha1(f"{data_dir}|{FORMAT_VERSION}".encode()).hexdigest()[:12]
    return workspace(spark, name, tag)


def ingest_request_archives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed request rows of every zipped CSV log in ``request_archives``."""
    return ingest_request_archives(spark, read_table(spark, data_dir, "request_archives"),
                                   _root(spark, "request_archives", data_dir))


def ingest_snapshot_exports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed panel of every CSV export in ``snapshot_exports``."""
    return ingest_snapshot_exports(spark, read_table(spark, data_dir, "snapshot_exports"),
                                   _root(spark, "snapshot_exports", data_dir))


def scan_csv_inferred_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, inferred type and value counts of every column of the panel exports.

    The lines themselves are written as one table with these types.
    """
    files = read_table(spark, data_dir, "snapshot_exports")
    return scan_csv_inferred(files, fresh_workspace(spark, "scan_csv_inferred"))[1]
