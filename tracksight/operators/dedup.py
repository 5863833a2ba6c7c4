"""Removing repeated deliveries of the same request."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

REQUEST_ORDER = ("ingest_time", "ts", "route", "user_id")


def first_arrival(df: DataFrame, key: str = "request_id",
                  order: Sequence[str] = REQUEST_ORDER) -> DataFrame:
    """One row per ``key``: the one that sorts first by ``order`` (NULLs first).

    Implemented as ``min`` of a struct whose leading fields are the order
    columns, followed by the remaining columns.  ``min`` is an ordinary
    aggregate, so Spark combines it map-side before the shuffle: a request
    delivered many times costs one partial row per task, not one sort of all
    its copies.  Struct comparison is field by field with NULL lowest, which
    is the requested tie-break order.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest]).alias("first")
    out = df.groupBy(key).agg(F.min(packed).alias("first"))
    return out.select(F.col(key), *[F.col(f"first.{c}").alias(c) for c in df.columns if c != key]) \
        .select(*df.columns)


def dedup_requests(requests: DataFrame) -> DataFrame:
    """Keep one record per request id: the first to arrive.

    Ties on arrival time go to the smallest ``ts``, then ``route``, then
    ``user_id``; rows still tied are identical.
    """
    return first_arrival(requests, "request_id", REQUEST_ORDER)
