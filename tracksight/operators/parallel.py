"""Preparing Python-heavy stages: spread over all cores, package on the workers.

AQE merges small shuffle partitions, which is right for JVM operators but
leaves a grouped ``applyInPandas`` over a small table (120 trees, a few
hundred series) in one Python worker.  An explicit ``repartition(n, keys)``
keeps ``n`` partitions; the grouping that follows reuses that partitioning, so
no extra exchange is planned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tracksight.session import ship_library


def worker_slots(df: DataFrame) -> int:
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "8"))
    return max(spark.sparkContext.defaultParallelism, shuffle)


def spread_groups(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` into at least one partition per core.

    Also makes sure the Python workers can import this package.
    """
    ship_library(df.sparkSession)
    return df.repartition(worker_slots(df), *keys)
