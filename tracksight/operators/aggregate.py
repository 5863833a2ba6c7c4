"""Per-series, per-bucket aggregation of an event log.

An aggregation spec maps a column to a list of measures.  A measure is
``"size"`` (rows, nulls in that column included), ``"nunique"`` (distinct
non-null values) or a function from the column to an aggregate ``Column``.
Output columns are named ``{column}_{measure}``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

Measure = str | Callable[[Column], Column]

#: Default measures of the general feature set: request and distinct counts
#: of the caller and of the endpoint.
GENERAL_SPEC: dict[str, list[Measure]] = {"user_id": ["size", "nunique"],
                                          "route": ["size", "nunique"]}
#: Default measures of the narrow feature set: the caller only.
NARROW_SPEC: dict[str, list[Measure]] = {"user_id": ["size", "nunique"]}


@dataclass(frozen=True)
class BucketAggregate:
    """The aggregated series and the ordered names of its base features."""
    df: DataFrame
    features: tuple[str, ...]
    keys: tuple[str, ...]


def _measure(column: str, measure: Measure, dimensions: Sequence[str]) -> tuple[str, Column]:
    if callable(measure):
        name = f"{column}_{getattr(measure, '__name__', 'measure')}"
        return name, measure(F.col(column))
    if measure == "size":
        return f"{column}_size", F.count(F.lit(1))
    if measure == "nunique":
        # A grouping column has exactly one non-null value per group; a
        # constant avoids the Expand that each extra distinct count costs.
        if column in dimensions:
            return f"{column}_nunique", F.lit(1).cast("bigint")
        return f"{column}_nunique", F.count_distinct(F.col(column))
    raise ValueError(f"unknown measure {measure!r}")


def approx_distinct_count(column: str, error: float) -> Column:
    """Estimated number of distinct non-null values, off by ``error`` of it as a rule.

    The sketch of a group grows with its values, so a log with many small
    groups needs little memory.
    """
    size = min(21, max(4, math.ceil(2 * math.log2(1.04 / error))))
    # A prefix, as sketches pass over empty texts.
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("v"), F.col(column).cast("string")), F.lit(size)))


def bucket_aggregate(df: DataFrame, dimensions: Sequence[str], bucket_col: str,
                     spec: Mapping[str, Sequence[Measure]] | None = None,
                     ratio: tuple[str, str, str] | None = ("requests_per_user", "user_id_size",
                                                           "user_id_nunique"),
                     approx_distinct: float | None = None) -> BucketAggregate:
    """One row per (dimensions, bucket) holding rows; empty buckets have no row.

    Rows with a NULL dimension are dropped first.  ``ratio`` names an output
    ``numerator / denominator`` column (``requests_per_user`` by default),
    NULL when the denominator is 0; it is a model input but not a base
    feature, so history operators do not lag it.  ``approx_distinct`` swaps
    exact distinct counts for HyperLogLog sketches with that relative error, for logs
    where one exact distinct count per bucket is too costly.
    """
    spec = dict(spec or GENERAL_SPEC)
    dims = list(dimensions)
    keyed = df.where(F.lit(True) if not dims else
                     F.expr(" AND ".join(f"`{d}` IS NOT NULL" for d in dims)))
    aggs: list[Column] = []
    names: list[str] = []
    for column, measures in spec.items():
        for m in measures:
            name, expr = _measure(column, m, dims)
            if approx_distinct is not None and m == "nunique" and column not in dims:
                expr = approx_distinct_count(column, approx_distinct)
            aggs.append(expr.cast("bigint").alias(name))
            names.append(name)
    out = keyed.groupBy(*dims, bucket_col).agg(*aggs)
    if ratio is not None:
        rname, num, den = ratio
        if num in names and den in names:
            out = out.withColumn(rname, F.try_divide(F.col(num).cast("double"),
                                                     F.nullif(F.col(den), F.lit(0))))
    return BucketAggregate(out, tuple(names), (*dims, bucket_col))
