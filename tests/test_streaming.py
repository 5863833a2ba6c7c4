"""Streaming jobs: restarts and replays neither lose nor double rows."""

import datetime as dt

from pyspark.sql import functions as F

import pytest

from tracksight.operators.dedup import dedup_requests
from tracksight.session import fresh_workspace
from tracksight.streaming.dedup import dedup_batch, read_dedup_output, start_dedup_stream
from tracksight.streaming.minute_counts import count_batch, read_minute_counts, start_minute_counts

SCHEMA = ("request_id string, ts double, user_id string, route string, method string, "
          "status int, latency_ms int, ingest_time timestamp")
T0 = dt.datetime(2026, 2, 1)


def rows(start, n, repeat_every=4):
    out = []
    for i in range(start, start + n):
        ing = T0 + dt.timedelta(seconds=10 * i)
        out.append((f"r{i}", 1_769_904_000.0 + 7 * i, f"u{i % 3}", f"/a{i % 2}", "GET", 200, 5, ing))
        if i % repeat_every == 0:  # a re-delivery a little later, and an exact copy
            out.append((f"r{i}", 1_769_904_000.0 + 7 * i, f"u{i % 3}", f"/a{i % 2}", "GET", 200, 5,
                        ing + dt.timedelta(seconds=95)))
            out.append(out[-2])
    return out


def land(spark, folder, batches):
    for i, part in enumerate(batches):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.parquet(f"{folder}/slice={i:04d}")


def test_dedup_stream_survives_restart(spark):
    root = fresh_workspace(spark, "test_stream_dedup")
    parts = [rows(0, 30), rows(30, 30), rows(60, 30), rows(90, 30)]
    schema = spark.createDataFrame([], SCHEMA).schema
    land(spark, f"{root}/in", parts[:2])
    start_dedup_stream(spark, f"{root}/in/slice=*", f"{root}/out", f"{root}/ckpt", schema)
    for i, part in enumerate(parts[2:], start=2):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.parquet(f"{root}/in/slice={i:04d}")
    start_dedup_stream(spark, f"{root}/in/slice=*", f"{root}/out", f"{root}/ckpt", schema)
    out = read_dedup_output(spark, f"{root}/out")
    everything = spark.createDataFrame([r for p in parts for r in p], SCHEMA)
    assert out.count() == everything.select("request_id").distinct().count() == 120
    assert out.exceptAll(dedup_requests(everything)).count() == 0


def test_replayed_batch_is_not_doubled(spark):
    root = fresh_workspace(spark, "test_stream_replay")
    first = spark.createDataFrame(rows(0, 10), SCHEMA)
    second = spark.createDataFrame(rows(10, 10), SCHEMA)
    dedup_batch(spark, first, 0, f"{root}/out")
    dedup_batch(spark, second, 1, f"{root}/out")
    dedup_batch(spark, second, 1, f"{root}/out")
    out = read_dedup_output(spark, f"{root}/out")
    assert out.count() == out.select("request_id").distinct().count() == 20


def test_repeat_after_the_window_is_written_again(spark):
    root = fresh_workspace(spark, "test_stream_window")
    a = [("x", 1.0, "u", "/a", "GET", 200, 1, T0)]
    b = [("x", 1.0, "u", "/a", "GET", 200, 1, T0 + dt.timedelta(days=2))]
    c = [("x", 1.0, "u", "/a", "GET", 200, 1, T0 + dt.timedelta(days=10))]
    for i, part in enumerate([a, b, c]):
        dedup_batch(spark, spark.createDataFrame(part, SCHEMA), i, f"{root}/out")
    kept = sorted(r.ingest_time for r in read_dedup_output(spark, f"{root}/out").collect())
    assert kept == [T0, T0 + dt.timedelta(days=10)]


@pytest.mark.parametrize("cuts", [[5], [2, 5], [1, 2, 3, 4, 5]])
def test_dedup_does_not_depend_on_batches(spark, cuts):
    root = fresh_workspace(spark, "test_stream_cuts")
    days = [0, 2, 4, 10, 14]  # 2 and 4 each follow a delivery within three days
    log = [("x", 1.0, "u", "/a", "GET", 200, 1, T0 + dt.timedelta(days=d)) for d in days]
    for i, (start, end) in enumerate(zip([0, *cuts], cuts)):
        dedup_batch(spark, spark.createDataFrame(log[start:end], SCHEMA), i, f"{root}/out")
    kept = sorted((r.ingest_time - T0).days for r in read_dedup_output(spark, f"{root}/out").collect())
    assert kept == [0, 10, 14]


def test_minute_counts_stream_matches_batch_and_restarts(spark):
    root = fresh_workspace(spark, "test_stream_counts")
    parts = [rows(0, 40), rows(40, 40), rows(80, 40)]
    schema = spark.createDataFrame([], SCHEMA).schema
    land(spark, f"{root}/in", parts[:1])
    start_minute_counts(spark, f"{root}/in/slice=*", f"{root}/out", f"{root}/ckpt", schema)
    for i, part in enumerate(parts[1:], start=1):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.parquet(f"{root}/in/slice={i:04d}")
    start_minute_counts(spark, f"{root}/in/slice=*", f"{root}/out", f"{root}/ckpt", schema)
    got = read_minute_counts(spark, f"{root}/out")
    allrows = spark.createDataFrame([r for p in parts for r in p], SCHEMA)
    want = (allrows.groupBy("route", F.timestamp_seconds((F.floor(F.floor("ts") / 60) * 60).cast("bigint"))
                            .alias("window_start"))
            .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("user_id").alias("distinct_users")))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_rows_far_behind_the_stream_are_dropped(spark):
    root = fresh_workspace(spark, "test_stream_late")
    now = [("a", 1_000_000.0, "u", "/a", "GET", 200, 1, T0)]
    late = [("b", 1_000_000.0 - 4 * 86_400, "u", "/a", "GET", 200, 1, T0 + dt.timedelta(hours=1)),
            ("c", 1_000_000.0 - 2 * 86_400, "u", "/a", "GET", 200, 1, T0 + dt.timedelta(hours=1))]
    count_batch(spark, spark.createDataFrame(now, SCHEMA), 0, root)
    count_batch(spark, spark.createDataFrame(late, SCHEMA), 1, root)
    assert read_minute_counts(spark, root).agg(F.sum("requests")).first()[0] == 2


@pytest.mark.parametrize("cuts", [[5], [2, 5], [1, 2, 3, 4, 5]])
def test_minute_counts_do_not_depend_on_batches(spark, cuts):
    root = fresh_workspace(spark, "test_count_cuts")
    days = [10, 8, 6, 14, 10]  # the third and the last are over three days behind an earlier arrival
    log = [(str(i), 86_400.0 * d, "u", "/a", "GET", 200, 1, T0 + dt.timedelta(minutes=50 * i)) for i, d in enumerate(days)]
    for i, (start, end) in enumerate(zip([0, *cuts], cuts)):
        count_batch(spark, spark.createDataFrame(log[start:end], SCHEMA), i, root)
    got = read_minute_counts(spark, root).select(F.unix_seconds("window_start") / 86_400, "requests", "distinct_users")
    assert sorted(map(tuple, got.collect())) == [(8, 1, 1), (10, 1, 1), (14, 1, 1)]
