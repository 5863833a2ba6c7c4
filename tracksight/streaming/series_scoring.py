"""Scoring (user, route) buckets from the request stream as each bucket closes.

The forest, its feature list, route vocabulary, contamination cut and bucket
anchor come from a saved detection model.  Spark keeps a small state for each
series: the counts of its open buckets and those of its last eight closed ones.
A bucket closes when the watermark, the largest ``ts`` so far minus the allowed
lateness, passes its end; a timer of the series then hands out the bucket with
its history.  The history is all that the features need, so a batch works on the
series it has rows or timers of and reads nothing that earlier batches wrote.

Scores are written per batch id, so a replayed batch replaces its own files.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tracksight.functions.naming import bucket_column
from tracksight.functions.time import bucket_label
from tracksight.operators.history import add_history
from tracksight.operators.isolation_forest import IsolationForestModel
from tracksight.session import ship_library
from tracksight.streaming.common import batch_path, request_stream, run_available

HISTORY = 8
STATE = "open_buckets array<bigint>, open_counts array<bigint>, closed_counts array<bigint>"
CLOSED = "user_id string, route string, bucket bigint, counts array<bigint>"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class SeriesHistory(StatefulProcessor):
    """Counts requests by bucket and returns each closed bucket with the eight before it."""

    def __init__(self, width: int):
        self.width = width

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("series", STATE)

    def _load(self) -> tuple[dict[int, int], list[int]]:
        found = self.state.get()
        if found is None:
            return {}, []
        buckets, counts, closed = found
        return dict(zip(buckets, counts)), list(closed)

    def _end(self, bucket: int) -> int:
        """Milliseconds at which a bucket, labelled by its middle, ends."""
        return (bucket - (self.width + 1) // 2 + self.width) * 1000

    def _save(self, waiting: dict[int, int], closed: list[int]) -> None:
        buckets = sorted(waiting)
        self.state.update((buckets, [waiting[b] for b in buckets], closed))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        waiting, closed = self._load()
        first = min(waiting, default=None)
        for part in rows:
            for bucket, count in Counter(part["bucket"].tolist()).items():
                waiting[bucket] = waiting.get(bucket, 0) + count
        # One timer for each series, at the end of its earliest open bucket.
        earliest = min(waiting)
        if earliest != first:
            if first is not None:
                self.handle.deleteTimer(self._end(first))
            self.handle.registerTimer(self._end(earliest))
        self._save(waiting, closed)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        waiting, closed = self._load()
        out = []
        for bucket in sorted(b for b in waiting if self._end(b) <= timerValues.getCurrentWatermarkInMs()):
            closed.append(waiting.pop(bucket))
            if len(closed) > HISTORY:
                out.append((*key, bucket, closed[-HISTORY - 1:]))
                closed = closed[-HISTORY:]
        if waiting:
            self.handle.registerTimer(self._end(min(waiting)))
        self._save(waiting, closed)
        if out:
            yield pd.DataFrame(out, columns=["user_id", "route", "bucket", "counts"])

    def close(self) -> None:
        pass


def closed_buckets(stream: DataFrame, width: int, origin: int, lateness: float) -> DataFrame:
    """Each closed bucket of a series with its count and the eight before it, oldest first."""
    rows = (stream.where(F.col("user_id").isNotNull() & F.col("route").isNotNull() & F.col("ts").isNotNull())
            .select("user_id", "route", bucket_label(F.floor("ts").cast("bigint"), origin, width).alias("bucket"),
                    F.timestamp_micros((F.col("ts") * 1_000_000).cast("bigint")).alias("at"))
            .withWatermark("at", f"{int(lateness * 1000)} milliseconds"))
    return rows.groupBy("user_id", "route").transformWithStateInPandas(SeriesHistory(width), CLOSED, "Append", "eventTime")


def score_closed(closed: DataFrame, model: IsolationForestModel) -> DataFrame:
    """Score and flag closed buckets, with the features the model was fitted on.

    The nine counts of a bucket are a short series of their own, so the same
    window expressions build its features.
    """
    name = bucket_column(int(model.extra["width"]))
    keys = ["user_id", "route", name]
    counts = closed.withColumnRenamed("bucket", name).select(*keys, F.posexplode("counts").alias("place", "n"))
    one = F.lit(1).cast("bigint")
    base = counts.select(*keys, "place", F.col("n").alias("user_id_size"), one.alias("user_id_nunique"),
                         F.col("n").alias("route_size"), one.alias("route_nunique"),
                         F.col("n").cast("double").alias("requests_per_user"))
    features, _ = add_history(base, keys, ["place"], ["user_id_size", "user_id_nunique", "route_size", "route_nunique"],
                              lags=HISTORY, differences=True, lengths=(3, 5, 8))
    scored = model.score(features.where(F.col("place") == HISTORY), keys, "anomaly_score")
    return model.flag(scored, "anomaly_score", "anomaly_flag")


def start_series_scoring(spark: SparkSession, source: str, root: str, checkpoint: str, schema,
                         model: IsolationForestModel, lateness: float = 0.0,
                         files_per_batch: int | None = 1):
    """Score everything available in ``source``; a later run goes on from the checkpoint.

    Rows more than ``lateness`` seconds behind the stream are not counted.
    """
    ship_library(spark)
    closed = closed_buckets(request_stream(spark, source, schema, files_per_batch),
                            int(model.extra["width"]), int(model.extra["origin"]), lateness)
    writer = closed.writeStream.outputMode("append").foreachBatch(
        lambda df, bid: score_closed(df, model).write.mode("overwrite").parquet(batch_path(f"{root}/scores", bid)))
    # State with timers needs this store; other streams of the session keep theirs.
    before = spark.conf.get(_PROVIDER, None)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        return run_available(writer, checkpoint)
    finally:
        spark.conf.unset(_PROVIDER) if before is None else spark.conf.set(_PROVIDER, before)


def read_series_scores(spark: SparkSession, root: str, width: int = 600) -> DataFrame:
    """All scores written so far; none before the first batch."""
    name = bucket_column(width)
    schema = (f"user_id string, route string, {name} bigint, anomaly_score double, "
              "anomaly_flag int, batch_id bigint")
    try:
        return spark.read.schema(schema).parquet(f"{root}/scores").drop("batch_id")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema).drop("batch_id")
