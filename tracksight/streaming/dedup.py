"""Streaming removal of repeated request deliveries.

A delivery is dropped when the same request id was delivered at most
``window`` earlier, whether or not that delivery was written; one that comes
later than that is written again.  Deliveries at the same time count once
(smallest ``ts``, ``route``, ``user_id``).  The rule looks at arrival times
only, so the result does not depend on how the log is cut into batches.

The times of all deliveries are kept beside the output.  Both tables are laid
out as ``ingest_day=D/batch_id=N``: a batch reads only the days its window
reaches, and a replayed batch replaces its own partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tracksight.operators.dedup import first_arrival, REQUEST_ORDER
from tracksight.streaming.common import request_stream, run_available

REPEAT_WINDOW = dt.timedelta(days=3)
DELIVERY_SCHEMA = "request_id string, ingest_time timestamp, ingest_day date, batch_id bigint"
OUTPUT_SCHEMA = ("request_id string, ts double, user_id string, route string, method string, "
                 "status int, latency_ms int, ingest_time timestamp, ingest_day date, "
                 "batch_id bigint")


def _earlier_deliveries(spark: SparkSession, folder: str, first: dt.date, last: dt.date) -> DataFrame:
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    pattern = f"{folder}/ingest_day={{{','.join(d.isoformat() for d in days)}}}"
    try:
        return spark.read.schema(DELIVERY_SCHEMA).option("basePath", folder).parquet(pattern)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], DELIVERY_SCHEMA)


def _write_days(df: DataFrame, batch_id: int, folder: str) -> None:
    (df.withColumn("ingest_day", F.to_date("ingest_time")).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("ingest_day", "batch_id").parquet(folder))


def dedup_batch(spark: SparkSession, batch: DataFrame, batch_id: int, output: str,
                window: dt.timedelta = REPEAT_WINDOW) -> None:
    """Write the deliveries of this batch that follow no other of their id within the window."""
    seen_folder = f"{output}_deliveries"
    # Deliveries of one id at one time are one row before the ids are shuffled into order.
    arrived = first_arrival(batch.withColumn("__at", F.struct("request_id", "ingest_time")), "__at", REQUEST_ORDER).drop("__at")
    bounds = arrived.agg(F.min("ingest_time").alias("lo"), F.max("ingest_time").alias("hi")).first()
    if bounds.lo is None:
        return
    earliest = bounds.lo - window
    earlier = (_earlier_deliveries(spark, seen_folder, earliest.date(), bounds.hi.date())
               .where((F.col("batch_id") < batch_id) & (F.col("ingest_time") >= F.lit(earliest)))
               .select("request_id", "ingest_time", F.lit(False).alias("__new")))
    order = Window.partitionBy("request_id").orderBy("ingest_time", "__new")
    before = F.lag("ingest_time").over(order)
    limit = F.col("ingest_time") - F.make_dt_interval(secs=F.lit(int(window.total_seconds())))
    fresh = (arrived.withColumn("__new", F.lit(True)).unionByName(earlier, allowMissingColumns=True)
             .withColumn("__before", before).where(F.col("__new") & (F.col("__before").isNull() | (F.col("__before") < limit)))
             .drop("__new", "__before"))
    _write_days(fresh, batch_id, output)
    _write_days(arrived.select("request_id", "ingest_time"), batch_id, seen_folder)


def start_dedup_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                       schema, files_per_batch: int | None = 1):
    """Run the dedup stream over everything available in ``source``."""
    stream = request_stream(spark, source, schema, files_per_batch)
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: dedup_batch(spark, df, bid, output))
    return run_available(writer, checkpoint)


def read_dedup_output(spark: SparkSession, output: str) -> DataFrame:
    df = spark.read.schema(OUTPUT_SCHEMA).parquet(output)
    return df.drop("ingest_day", "batch_id")
