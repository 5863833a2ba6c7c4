"""Summary tables for exploring traffic and account panels.

Every report is an aggregate over the whole table; results are small (one row
per route, column, date or bin) but the work is distributed: counts are
combined map-side and only per-group partial results are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Width of the two-sided control band, in population standard deviations.
BAND_Z = 1.96


def band_columns(value: str, names: tuple[str, str, str, str], z: float = BAND_Z) -> list[Column]:
    """Aggregates of ``value``: mean, population deviation, lower and upper band."""
    mean, sd = F.avg(value), F.stddev_pop(value)
    columns = (mean, sd, mean - F.lit(z) * sd, mean + F.lit(z) * sd)
    return [c.alias(n) for c, n in zip(columns, names)]


def control_bands(per_bucket: DataFrame, group: str, value: str, z: float = BAND_Z,
                  names: tuple[str, str, str, str] | None = None,
                  count_name: str = "buckets") -> DataFrame:
    """Mean and mean ± z population deviations of ``value`` per ``group``.

    The input has one row per non-empty bucket; empty buckets are not
    zero-filled.  The lower band is not clipped at 0.
    """
    mean_n, sd_n, lo_n, hi_n = names or (f"mean_{value}", f"sd_{value}",
                                         "lower_band", "upper_band")
    return per_bucket.groupBy(group).agg(F.count(F.lit(1)).alias(count_name),
                                         *band_columns(value, (mean_n, sd_n, lo_n, hi_n), z))


def route_bucket_counts(bucketed: DataFrame, bucket_col: str, route: str = "route",
                        user: str = "user_id") -> DataFrame:
    """Requests and distinct non-null users per (route, bucket) with rows."""
    return (bucketed.where(F.col(route).isNotNull())
            .groupBy(route, bucket_col)
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_distinct(F.col(user)).alias("users")))


def user_mean_rate(bucketed: DataFrame, bucket_col: str, user: str = "user_id") -> DataFrame:
    """Each user's mean requests per active bucket.

    Two aggregates: first per (user, bucket), which spreads even the busiest
    user over all of its buckets, then per user on that much smaller table.
    """
    per_bucket = (bucketed.where(F.col(user).isNotNull())
                  .groupBy(user, bucket_col).agg(F.count(F.lit(1)).alias("n")))
    return per_bucket.groupBy(user).agg(
        F.sum("n").cast("bigint").alias("requests"),
        F.count(F.lit(1)).alias("active_buckets"),
    ).withColumn("mean_rate", F.col("requests") / F.col("active_buckets"))


def equal_width_histogram(values: DataFrame, value: str, bins: int = 10,
                          count_name: str = "users") -> DataFrame:
    """Histogram with ``bins`` equal bins from the minimum to the maximum.

    Bin ``i`` covers ``[lo + (i-1)d, lo + i*d)``; the last bin also holds the
    maximum.  A constant input spans ``value ± 0.5``.  All bins are returned,
    empty ones with count 0.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    v = values.select(F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    lo_raw = v.select(F.min("v")).scalar()
    hi_raw = v.select(F.max("v")).scalar()
    lo = F.when(lo_raw == hi_raw, lo_raw - F.lit(0.5)).otherwise(lo_raw)
    hi = F.when(lo_raw == hi_raw, hi_raw + F.lit(0.5)).otherwise(hi_raw)
    width = (hi - lo) / F.lit(float(bins))
    idx = F.least(F.floor((F.col("v") - lo) / width).cast("int") + F.lit(1), F.lit(bins))
    counts = v.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias(count_name))
    edges = values.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (F.broadcast(edges).join(counts, "bin", "left")
            .select(
                "bin",
                (lo + (F.col("bin") - 1) * width).alias("lower"),
                (lo + F.col("bin") * width).alias("upper"),
                F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name),
            ))


def _long_form(df: DataFrame, columns: Sequence[str], name: str = "column_name",
               value: str = "value") -> DataFrame:
    return df.unpivot([], list(columns), name, value)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]


def categorical_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: non-null count, distinct values, top value and its count.

    ``columns`` defaults to every string column.  Ties for the top value go to
    the smallest value (code-point order).  One shuffle of (column, value)
    partial counts; the per-column step works on the table of distinct values.
    """
    columns = list(columns) if columns else string_columns(df)
    counts = (_long_form(df.select(*[F.col(c).cast("string") for c in columns]), columns)
              .where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    return counts.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("non_null"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.min_by("value", F.struct((-F.col("n")).alias("neg"), F.col("value"))).alias("top_value"),
        F.max("n").alias("top_freq"),
    )


def top_value_shares(df: DataFrame, columns: Sequence[str], k: int = 20) -> DataFrame:
    """Top ``k`` values per column with counts and shares of all non-null rows.

    The ranking window holds only ``row_number``, so Spark limits each
    column to its top ``k`` within every task before the exchange; the
    per-column totals are a separate aggregate with one row per profiled
    column, joined by broadcast.
    """
    counts = (_long_form(df.select(*[F.col(c).cast("string") for c in columns]), columns)
              .where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))
    totals = counts.groupBy("column_name").agg(F.sum("rows").alias("total"))
    w_rank = Window.partitionBy("column_name").orderBy(F.desc("rows"), F.asc("value"))
    top = counts.withColumn("rank", F.row_number().over(w_rank)).where(F.col("rank") <= k)
    return (top.join(F.broadcast(totals), "column_name")
            .select("column_name", F.col("rank").cast("int"), "value", "rows",
                    (F.col("rows") / F.col("total")).alias("share")))


def top_values(df: DataFrame, column: str, k: int = 10, out: str | None = None) -> DataFrame:
    """The ``k`` most frequent non-null values, ties by smaller value, ranked 1..k."""
    name = out or column
    counts = (df.where(F.col(column).isNotNull())
              .groupBy(F.col(column).alias(name)).agg(F.count(F.lit(1)).alias("rows")))
    ranked = counts.orderBy(F.desc("rows"), F.asc(name)).limit(k)
    w = Window.orderBy(F.desc("rows"), F.asc(name))
    # ``ranked`` holds at most k rows, so the unpartitioned window is bounded.
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), name, "rows")


def column_totals(df: DataFrame, columns: Sequence[str], name: str = "holding",
                  value: str = "total") -> DataFrame:
    """Sum of each column's non-null values (0 if none), one row per column."""
    agg = df.agg(*[F.coalesce(F.sum(c), F.lit(0.0)).cast("double").alias(c) for c in columns])
    return _long_form(agg, columns, name, value)


def column_nonzero_means(df: DataFrame, columns: Sequence[str], name: str = "holding",
                         value: str = "mean_nonzero") -> DataFrame:
    """Mean of each column ignoring zeros and NULLs (NULL if nothing is left)."""
    agg = df.agg(*[F.avg(F.nullif(F.col(c), F.lit(0.0))).cast("double").alias(c)
                   for c in columns])
    return _long_form(agg, columns, name, value)


def rows_per_value(df: DataFrame, column: str, count_name: str = "rows") -> DataFrame:
    """Row count per distinct value (NULL included as a value)."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))


def rate_per_group(df: DataFrame, group: str, flag: Column, rows: str = "rows",
                   hits: str = "churners", rate: str = "churn_rate") -> DataFrame:
    """Rows, flagged rows and their ratio per group."""
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias(rows),
        F.count_if(flag).alias(hits),
    ).withColumn(rate, F.col(hits) / F.col(rows))
