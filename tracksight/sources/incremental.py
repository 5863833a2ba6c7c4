"""Incremental, restart-safe ingestion into a folder of committed runs.

Layout under ``root``::

    runs/<run id>/<table>/      Parquet output of one run, one folder per table
    runs/<run id>/manifest/     keys of the inputs the run ingested

A run writes its tables first and its manifest last, so a run that dies
half-way leaves no manifest: its folder is ignored by readers and its inputs
are ingested again by the next run.  An input is new when its key is in no
committed manifest.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F


def committed_runs(spark: SparkSession, root: str) -> list[str]:
    """Folders of the runs whose manifest was written."""
    try:
        files = (spark.read.parquet(f"{root}/runs/*/manifest")
                 .select(F.input_file_name().alias("f")).distinct().collect())
    except AnalysisException:
        return []
    runs = set()
    for row in files:
        path = row.f
        runs.add(path[: path.rindex("/manifest/")])
    return sorted(runs)


def ingested_keys(spark: SparkSession, root: str) -> DataFrame | None:
    runs = committed_runs(spark, root)
    if not runs:
        return None
    return spark.read.parquet(*[f"{r}/manifest" for r in runs])


def ingest_new(spark: SparkSession, root: str, items: DataFrame, keys: Sequence[str],
               process: Callable[[DataFrame], dict[str, DataFrame]]) -> str | None:
    """Process the items whose keys are not yet committed; returns the run folder.

    ``process`` receives the new items and returns the tables to write.
    """
    keys = list(keys)
    done = ingested_keys(spark, root)
    new = items if done is None else items.join(done.select(*keys).distinct(), keys, "left_anti")
    new_keys = new.select(*keys).distinct()
    new_keys_path = f"{root}/staging/{uuid.uuid4().hex}"
    new_keys.write.parquet(new_keys_path)
    pending = spark.read.parquet(new_keys_path)
    if pending.isEmpty():
        return None
    todo = items.join(pending, keys, "left_semi")
    run = f"{root}/runs/{uuid.uuid4().hex}"
    for name, table in process(todo).items():
        table.write.parquet(f"{run}/{name}")
    pending.write.parquet(f"{run}/manifest")
    return run


def read_committed(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame:
    """The union of one table over all committed runs (empty if there are none)."""
    runs = committed_runs(spark, root)
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{r}/{table}" for r in runs])
