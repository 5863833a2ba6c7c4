"""Running totals and neighbours in a global order, without a one-task window.

An unpartitioned ``Window.orderBy`` moves every row into one task.  Here the
ordered values are cut into ranges at approximate quantiles (one sketch
aggregate; only the range edges reach the driver), running sums are taken
inside each range in parallel, and each range is shifted by the total of the
ranges before it.  The per-range totals table has one row per range and
group; Spark broadcasts it while it is small.  Results are exact: the quantiles only decide
where ranges start, not what is summed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window, functions as F

RANGE = "__range"


def _range_edges(df: DataFrame, order_col: str, ranges: int) -> list[float]:
    if ranges <= 1:
        return []
    probs = [i / ranges for i in range(1, ranges)]
    row = df.select(F.percentile_approx(F.col(order_col).cast("double"), probs, 10_000)).first()
    edges = sorted({float(v) for v in (row[0] or [])})
    return edges


def with_ranges(df: DataFrame, order_col: str, ranges: int) -> DataFrame:
    """Add a range id that increases with ``order_col``."""
    edges = _range_edges(df, order_col, ranges)
    if not edges:
        return df.withColumn(RANGE, F.lit(0.0))
    splits = [float("-inf"), *edges, float("inf")]
    tmp = f"{order_col}__as_double"
    bucketed = Bucketizer(splits=splits, inputCol=tmp, outputCol=RANGE,
                          handleInvalid="keep").transform(
        df.withColumn(tmp, F.col(order_col).cast("double")))
    return bucketed.drop(tmp)


def default_ranges(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def running_totals(df: DataFrame, order_col: str, value_cols: Sequence[str],
                   by: Sequence[str] = (), descending: bool = False,
                   ranges: int | None = None, prefix: str = "cum_") -> DataFrame:
    """Inclusive running sums of ``value_cols`` along ``order_col`` within ``by``.

    ``df`` should hold one row per distinct (``by``, ``order_col``), as after
    a ``groupBy``; rows with equal order values would otherwise be summed in
    an arbitrary order.
    """
    ranges = default_ranges(df) if ranges is None else ranges
    ranged = with_ranges(df, order_col, ranges)
    rng = F.col(RANGE).desc() if descending else F.col(RANGE).asc()
    key = F.col(order_col).desc() if descending else F.col(order_col).asc()
    inner = Window.partitionBy(*by, RANGE).orderBy(key).rowsBetween(Window.unboundedPreceding,
                                                                    Window.currentRow)
    totals = ranged.groupBy(*by, RANGE).agg(*[F.sum(c).alias(f"__tot_{c}") for c in value_cols])
    outer = Window.partitionBy(*by).orderBy(rng).rowsBetween(Window.unboundedPreceding,
                                                            Window.currentRow)
    offsets = totals.select(*by, RANGE, *[
        (F.sum(f"__tot_{c}").over(outer) - F.col(f"__tot_{c}")).alias(f"__off_{c}")
        for c in value_cols])
    joined = ranged.join(offsets, [*by, RANGE])
    return joined.select(*df.columns, *[
        (F.sum(c).over(inner) + F.col(f"__off_{c}")).alias(f"{prefix}{c}") for c in value_cols])


def with_previous(df: DataFrame, order_col: str, value_cols: Sequence[str],
                  by: Sequence[str] = (), ranges: int | None = None,
                  prefix: str = "prev_") -> DataFrame:
    """Values of the row just before each row in ascending ``order_col`` order.

    NULL for the first row of each group.  Inside a range this is a ``lag``;
    the first row of a range takes the last row of the nearest earlier
    non-empty range, looked up in a one-row-per-range table.
    """
    ranges = default_ranges(df) if ranges is None else ranges
    ranged = with_ranges(df, order_col, ranges)
    inner = Window.partitionBy(*by, RANGE).orderBy(F.col(order_col).asc())
    lasts = ranged.groupBy(*by, RANGE).agg(*[
        F.max_by(F.col(c), F.col(order_col)).alias(f"__last_{c}") for c in value_cols])
    prev_range = Window.partitionBy(*by).orderBy(RANGE)
    carried = lasts.select(*by, RANGE, *[
        F.lag(f"__last_{c}").over(prev_range).alias(f"__carry_{c}") for c in value_cols])
    joined = ranged.join(carried, [*by, RANGE])
    first_in_range = F.row_number().over(inner) == 1
    return joined.select(*df.columns, *[
        F.when(first_in_range, F.col(f"__carry_{c}"))
        .otherwise(F.lag(F.col(c)).over(inner)).alias(f"{prefix}{c}") for c in value_cols])
