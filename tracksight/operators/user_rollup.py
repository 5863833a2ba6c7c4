"""Requests and distinct users at many bucket widths from one table of partial results.

The log is read once, into one row for each route and shortest bucket with its
number of requests and a sketch of its users.  Sketches merge, so every wider
bucket, and every bucket over all routes, comes from that table.  Small groups
have small sketches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from tracksight.functions.time import bucket_label

WIDTHS = (10, 30, 60, 180, 300)
#: Sketches of 2**14 registers are off by 0.8% as a rule.
SKETCH_SIZE = 14


def user_partials(requests: DataFrame, width: int = WIDTHS[0]) -> DataFrame:
    """Requests and user sketch by route and bucket, with the bucket's first second and the log's.

    Requests without a route have rows of their own; they count in totals over all routes.
    """
    second = F.floor("ts").cast("bigint")
    origin = requests.select(F.min(second)).scalar()
    start = second - F.pmod(second - origin, F.lit(width))
    # A prefix, as sketches pass over empty texts.
    user = F.concat(F.lit("u"), F.col("user_id"))
    return requests.groupBy("route", start.alias("start")).agg(
        F.count("*").alias("requests"), F.hll_sketch_agg(user, F.lit(SKETCH_SIZE)).alias("users")).withColumn("origin", origin)


def distinct_user_rollup(partials: DataFrame, widths: Sequence[int] = WIDTHS) -> DataFrame:
    """Requests and approximate distinct users for each width, per route and over all routes (route null).

    Widths must be multiples of that of the partial results.  A bucket's label is its middle.
    """
    label = lambda width: bucket_label(F.col("start"), F.col("origin"), width)
    buckets = F.explode(F.array(*[F.struct(F.lit(w).alias("width_sec"), label(w).alias("bucket")) for w in widths]))
    merged = [F.sum("requests").alias("requests"), F.hll_union_agg("users").alias("users")]
    routes = partials.select("route", "requests", "users", buckets.alias("b")).groupBy("route", "b.width_sec", "b.bucket").agg(*merged)
    everything = routes.groupBy("width_sec", "bucket").agg(*merged).withColumn("route", F.lit(None).cast("string"))
    return routes.where(F.col("route").isNotNull()).unionByName(everything).select(
        "route", "width_sec", "bucket", "requests", F.hll_sketch_estimate("users").alias("approx_users"))
