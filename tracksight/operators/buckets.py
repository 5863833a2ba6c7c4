"""Fixed-width time buckets anchored at the earliest second of a log.

A bucket of width ``w`` is the half-open interval ``[t0 + k*w, t0 + (k+1)*w)``
and is labelled by its midpoint ``t0 + k*w + ceil(w/2)``.  The anchor ``t0`` is
the minimum whole second over the *whole* table, so one earlier event moves
every bucket; an explicit ``origin`` pins it instead.

The anchor is a scalar subquery: Spark runs the one-row ``min`` aggregate once
(partial aggregates per task, one tiny final merge) and inlines the value, so
no join and no driver round trip is needed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, functions as F

from tracksight.functions.naming import bucket_column
from tracksight.functions.time import bucket_label, floor_seconds


def with_epoch_seconds(df: DataFrame, ts_col: str = "ts", out: str = "ts_sec") -> DataFrame:
    """Add whole epoch seconds of a fractional epoch-second column."""
    return df.withColumn(out, floor_seconds(ts_col))


def log_anchor(df: DataFrame, seconds_col: str) -> Column:
    """The earliest whole second of the table, as a scalar-subquery column."""
    return df.select(F.min(F.col(seconds_col)).cast("bigint")).scalar()


def time_bucket(df: DataFrame, width: int, seconds_col: str = "ts_sec",
                origin: int | None = None, out: str | None = None) -> DataFrame:
    """Label every row with the midpoint of its ``width``-second bucket."""
    return time_bucket_multi(df, [width], seconds_col, origin, outputs=[out] if out else None)


def time_bucket_multi(df: DataFrame, widths: Iterable[int], seconds_col: str = "ts_sec",
                      origin: int | None = None,
                      outputs: list[str] | None = None) -> DataFrame:
    """Label every row with buckets of several widths that share one anchor."""
    widths = list(widths)
    for w in widths:
        if w <= 0:
            raise ValueError(f"bucket width must be positive, got {w}")
    names = outputs or [bucket_column(w) for w in widths]
    anchor = F.lit(int(origin)) if origin is not None else log_anchor(df, seconds_col)
    return df.withColumns({
        name: bucket_label(F.col(seconds_col), anchor, w) for name, w in zip(names, widths)
    })
