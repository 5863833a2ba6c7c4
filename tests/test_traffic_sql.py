"""Traffic jobs against their reference SQL on the sf0.01 tables."""

import pytest

from tracksight.plans import traffic

JOBS = {
    "event_features": traffic.event_features_job,
    "route_traffic_history": traffic.route_traffic_history_job,
    "time_bucket": traffic.time_bucket_job,
    "time_bucket_multi": traffic.time_bucket_multi_job,
    "epoch_to_time": traffic.epoch_to_time_job,
    "dedup_requests": traffic.dedup_requests_job,
    "bucket_aggregate": traffic.bucket_aggregate_job,
    "event_lag_features": traffic.event_lag_features_job,
    "lag_differences": traffic.lag_differences_job,
    "moving_averages": traffic.moving_averages_job,
    "event_features_narrow": traffic.event_features_narrow_job,
    "request_bands": traffic.request_bands_job,
    "distinct_user_bands": traffic.distinct_user_bands_job,
    "user_mean_rate": traffic.user_mean_rate_job,
    "rate_histogram": traffic.rate_histogram_job,
    "traffic_exploration": traffic.traffic_exploration_job,
    "find_traffic_drops": traffic.find_traffic_drops_job,
}


def test_approximate_distinct_users_stay_within_bound(spark, tables):
    from pyspark.sql import functions as F
    folder, _ = tables
    approx = traffic.approx_bucket_distinct_users_job(spark, folder)
    exact = traffic.bucket_aggregate_job(spark, folder).select(
        "route", "interval_window_30_sec", "user_id_size", "user_id_nunique")
    both = approx.join(exact, ["route", "interval_window_30_sec"], "full")
    assert both.where(F.col("approx_users").isNull() | F.col("user_id_nunique").isNull()).count() == 0
    assert both.where(F.col("requests") != F.col("user_id_size")).count() == 0
    small = both.where(F.col("user_id_nunique") <= 1)
    assert small.where(F.col("approx_users") != F.col("user_id_nunique")).count() == 0
    off = both.where(F.abs(F.col("approx_users") - F.col("user_id_nunique"))
                     > 0.05 * F.col("user_id_nunique"))
    assert off.count() == 0


def test_rolled_up_users_stay_within_bound_at_every_width(spark, tables):
    folder, duck = tables
    exact = {}
    for width in (10, 30, 60, 180, 300):
        first = "(SELECT min(CAST(floor(ts) AS BIGINT)) FROM api_requests)"
        rows = duck.execute(f"""
            WITH t AS (SELECT route, user_id, CAST(floor(ts) AS BIGINT) AS t, {first} AS t0 FROM api_requests),
            b AS (SELECT route, user_id, t0 + (t - t0) // {width} * {width} + {-(-width // 2)} AS bucket FROM t)
            SELECT route, bucket, count(*), count(DISTINCT user_id) FROM b WHERE route IS NOT NULL GROUP BY ALL
            UNION ALL SELECT NULL, bucket, count(*), count(DISTINCT user_id) FROM b GROUP BY ALL""").fetchall()
        exact |= {(route, width, at): (requests, users) for route, at, requests, users in rows}
    found = {tuple(r[:3]): tuple(r[3:]) for r in traffic.distinct_user_rollup_job(spark, folder).collect()}
    assert found.keys() == exact.keys()
    for key, (requests, users) in exact.items():
        assert found[key][0] == requests
        assert found[key][1] == users if users < 2 else abs(found[key][1] - users) <= 0.05 * users


def test_approximate_users_need_no_fixed_memory_per_bucket(spark, tables):
    """Buckets hold few users each, so their sketches must start small."""
    folder, _ = tables
    plan = traffic.approx_bucket_distinct_users_job(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "hll_sketch_agg" in plan and "approx_count_distinct" not in plan
