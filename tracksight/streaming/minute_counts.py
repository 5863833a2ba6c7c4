"""Streaming requests and distinct users per route and epoch-aligned minute.

A row is dropped when its ``ts`` lies more than ``lateness`` below the largest
``ts`` that arrived before it, in its own micro-batch or an earlier one, so
the result does not depend on how the log is cut into batches.  Each batch
writes two partial tables under its batch id, laid out by day: request counts
per (route, minute) and the distinct (route, minute, user) triples it saw.  It
then rewrites the days it touched in the result table, so a window is
corrected whenever late rows for it arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tracksight.streaming.common import batch_path, earlier_batches, request_stream, run_available

LATENESS_SECONDS = 3 * 86_400
COUNTS = "route string, minute bigint, requests bigint, day bigint"
USERS = "route string, minute bigint, user_id string, day bigint"
RESULT = "route string, minute bigint, requests bigint, distinct_users bigint, day bigint"
PROGRESS = "max_ts double"


def rows_in_time(batch: DataFrame, seen: float | None, lateness: float) -> DataFrame:
    """Rows at most ``lateness`` behind the largest ``ts`` that arrived earlier.

    ``seen`` is that maximum before the batch.  Within it, the running maximum
    is taken per arrival time, hour by hour, and the hours are then chained.
    """
    earlier = (Window.unboundedPreceding, -1)
    times = batch.groupBy("ingest_time").agg(F.max("ts").alias("_top")).where(F.col("ingest_time").isNotNull()) \
        .withColumn("_hour", F.date_trunc("hour", "ingest_time"))
    hours = times.groupBy("_hour").agg(F.max("_top").alias("_top")).select(
        "_hour", F.max("_top").over(Window.orderBy("_hour").rowsBetween(*earlier)).alias("_before"))
    within = F.max("_top").over(Window.partitionBy("_hour").orderBy("ingest_time").rowsBetween(*earlier))
    seen_by = times.withColumn("_within", within).join(hours, "_hour").select(
        "ingest_time", F.greatest(F.lit(seen).cast("double"), "_before", "_within").alias("_seen"))
    in_time = F.col("_seen").isNull() | (F.col("ts") >= F.col("_seen") - F.lit(lateness))
    return batch.join(seen_by, "ingest_time", "left").where(in_time).drop("_seen")


def count_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str,
                lateness: int = LATENESS_SECONDS) -> None:
    prior = earlier_batches(spark, f"{root}/progress", PROGRESS, batch_id)
    rows = rows_in_time(batch, prior.agg(F.max("max_ts")).first()[0], lateness)
    minute = (F.floor(F.floor("ts") / 60) * 60).cast("bigint").alias("minute")
    keyed = rows.where(F.col("route").isNotNull() & F.col("ts").isNotNull()).select("route", minute, "user_id") \
        .withColumn("day", F.floor(F.col("minute") / 86_400))
    keyed.groupBy("route", "minute", "day").agg(F.count(F.lit(1)).alias("requests")) \
        .write.mode("overwrite").partitionBy("day").parquet(batch_path(f"{root}/counts", batch_id))
    keyed.where(F.col("user_id").isNotNull()).distinct() \
        .write.mode("overwrite").partitionBy("day").parquet(batch_path(f"{root}/users", batch_id))
    _rewrite_days(spark, batch_id, root)
    batch.agg(F.max("ts").alias("max_ts")) \
        .write.mode("overwrite").parquet(batch_path(f"{root}/progress", batch_id))


def _rewrite_days(spark: SparkSession, batch_id: int, root: str) -> None:
    """Merge the partial tables of all batches for the days that one batch has rows of."""
    counts = spark.read.schema(f"{COUNTS}, batch_id bigint").parquet(f"{root}/counts")
    days = [r.day for r in counts.where(F.col("batch_id") == batch_id).select("day").distinct().collect()]
    users = spark.read.schema(f"{USERS}, batch_id bigint").parquet(f"{root}/users")
    key = ["route", "minute", "day"]
    requests = counts.where(F.col("day").isin(days)).groupBy(*key).agg(F.sum("requests").alias("requests"))
    distinct = users.where(F.col("day").isin(days)).groupBy(*key).agg(
        F.count_distinct("user_id").alias("distinct_users"))
    requests.join(distinct, key, "left").na.fill(0, ["distinct_users"]) \
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{root}/result")


def start_minute_counts(spark: SparkSession, source: str, root: str, checkpoint: str, schema,
                        files_per_batch: int | None = 1):
    stream = request_stream(spark, source, schema, files_per_batch)
    writer = stream.writeStream.foreachBatch(lambda df, bid: count_batch(spark, df, bid, root))
    return run_available(writer, checkpoint)


def read_minute_counts(spark: SparkSession, root: str) -> DataFrame:
    """The result table: one row per (route, minute) with rows."""
    return spark.read.schema(RESULT).parquet(f"{root}/result").select(
        "route", F.timestamp_seconds("minute").alias("window_start"), "requests", "distinct_users")
