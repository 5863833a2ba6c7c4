"""Traffic features and exploration reports over the API request log.

The request table has one row per delivered log record: ``request_id``,
``ts`` (fractional epoch seconds), ``user_id``, ``route``, ``method``,
``status``, ``latency_ms``, ``ingest_time``.  Buckets are anchored at the
earliest whole second of the whole table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from tracksight.functions.naming import bucket_column
from tracksight.operators.aggregate import (
    GENERAL_SPEC, NARROW_SPEC, Measure, approx_distinct_count, bucket_aggregate,
)
from tracksight.operators.buckets import time_bucket, time_bucket_multi, with_epoch_seconds
from tracksight.operators.dedup import dedup_requests
from tracksight.operators.history import FeatureCatalog, add_history
from tracksight.operators.parallel import spread_groups
from tracksight.operators.profiling import (
    band_columns, control_bands, equal_width_histogram, route_bucket_counts, user_mean_rate,
)
from tracksight.operators.traffic_drops import find_traffic_drops
from tracksight.operators.user_rollup import distinct_user_rollup, user_partials
from tracksight.session import fresh_workspace
from tracksight.sources.parquet import read_table

REQUESTS = "api_requests"
#: Bucket widths of the exploration report, in seconds.
EXPLORATION_WIDTHS = (10, 30, 60, 180, 300)
#: History depth and trailing-average lengths of the event features.
DEFAULT_LAGS = 8
DEFAULT_LENGTHS = (3, 5, 8)


@dataclass(frozen=True)
class EventFeatures:
    """Per-series, per-bucket features and the names that describe them."""
    df: DataFrame
    dimensions: tuple[str, ...]
    bucket: str
    base: tuple[str, ...]
    ratio: str | None
    catalog: FeatureCatalog

    @property
    def feature_names(self) -> tuple[str, ...]:
        """Model inputs: base counts, the ratio, lags, differences, averages."""
        ratio = (self.ratio,) if self.ratio else ()
        return (*self.base, *ratio, *self.catalog.all_names())

    @property
    def deepest_lag(self) -> str | None:
        names = self.catalog.lag_names()
        return self.catalog.lags[self.base[0]][-1] if names else None


def requests_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REQUESTS)


def bucketed_requests(requests: DataFrame, width: int, origin: int | None = None) -> DataFrame:
    """Requests with ``ts_sec`` and the ``width``-second bucket label."""
    return time_bucket(with_epoch_seconds(requests), width, "ts_sec", origin)


def event_features(requests: DataFrame, dimensions: Sequence[str] = ("route",),
                   width: int = 30, lags: int = DEFAULT_LAGS,
                   lengths: Sequence[int] = DEFAULT_LENGTHS,
                   spec: Mapping[str, Sequence[Measure]] | None = None,
                   origin: int | None = None, differences: bool = True,
                   approx_distinct: float | None = None, fixed_partitions: bool = False) -> EventFeatures:
    """Bucket, aggregate per series, then add lags, differences and averages.

    Plan: one scalar ``min`` for the anchor; one partial/final aggregate keyed
    by (dimensions, bucket); one exchange on the dimensions feeding a single
    ``Window`` for all history columns.  A series has at most one row per
    bucket, so the rows sorted per series are bounded by span / width however
    much traffic a hot series carries.  ``fixed_partitions`` keeps that exchange
    as wide as the session's shuffle setting, for Python stages that follow.
    """
    dims = tuple(dimensions)
    bucket = bucket_column(width)
    agg = bucket_aggregate(bucketed_requests(requests, width, origin), dims, bucket,
                           spec or GENERAL_SPEC, approx_distinct=approx_distinct)
    rows = spread_groups(agg.df, *dims) if fixed_partitions else agg.df
    df, catalog = add_history(rows, dims, [bucket], agg.features, lags=lags,
                              differences=differences, lengths=lengths)
    ratio = "requests_per_user" if "requests_per_user" in agg.df.columns else None
    return EventFeatures(df, dims, bucket, agg.features, ratio, catalog)


def drop_warmup(features: EventFeatures) -> DataFrame:
    """Rows whose deepest lag exists: the first ``lags`` rows of a series go."""
    deepest = features.deepest_lag
    return features.df if deepest is None else features.df.where(F.col(deepest).isNotNull())


# --------------------------------------------------------------------- jobs


def epoch_to_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole epoch seconds of every request and the matching UTC instant."""
    r = with_epoch_seconds(requests_table(spark, data_dir))
    return r.select("request_id", "ts_sec", F.timestamp_seconds("ts_sec").alias("event_time"))


def time_bucket_job(spark: SparkSession, data_dir: str, width: int = 30) -> DataFrame:
    """Every request labelled with its ``width``-second bucket midpoint."""
    r = bucketed_requests(requests_table(spark, data_dir), width)
    return r.select("request_id", "ts_sec", bucket_column(width))


def time_bucket_multi_job(spark: SparkSession, data_dir: str,
                          widths: Sequence[int] = EXPLORATION_WIDTHS) -> DataFrame:
    """Every request labelled with buckets of several widths and one anchor."""
    r = time_bucket_multi(with_epoch_seconds(requests_table(spark, data_dir)), widths)
    return r.select("request_id", "ts_sec", *[bucket_column(w) for w in widths])


def dedup_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per request id, the first to arrive."""
    return dedup_requests(requests_table(spark, data_dir))


def bucket_aggregate_job(spark: SparkSession, data_dir: str,
                         dimensions: Sequence[str] = ("route",), width: int = 30) -> DataFrame:
    """Request and distinct counts per series and bucket, with requests per user."""
    bucket = bucket_column(width)
    agg = bucket_aggregate(bucketed_requests(requests_table(spark, data_dir), width),
                           dimensions, bucket, GENERAL_SPEC)
    return agg.df.select(*dimensions, bucket, *agg.features, "requests_per_user")


def approx_bucket_distinct_users_job(spark: SparkSession, data_dir: str,
                                     width: int = 30, rsd: float = 0.01) -> DataFrame:
    """Requests and a HyperLogLog distinct-user estimate per route and bucket."""
    bucket = bucket_column(width)
    r = bucketed_requests(requests_table(spark, data_dir), width)
    return (r.where(F.col("route").isNotNull())
            .groupBy("route", bucket)
            .agg(F.count(F.lit(1)).alias("requests"),
                 approx_distinct_count("user_id", rsd).alias("approx_users")))


def _route_series(spark: SparkSession, data_dir: str, **kw) -> EventFeatures:
    return event_features(requests_table(spark, data_dir), ("route",), 30, **kw)


def event_lag_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lags 1..8 of the four per-bucket counts in each route's series."""
    f = _route_series(spark, data_dir, lengths=(), differences=False)
    return f.df.select("route", f.bucket, *f.base, *f.catalog.lag_names())


def lag_differences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences of each count to its value 1..8 active buckets earlier."""
    f = _route_series(spark, data_dir, lengths=())
    return f.df.select("route", f.bucket, *f.base, *f.catalog.difference_names())


def moving_averages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing averages over 3, 5 and 8 active buckets of each count."""
    f = _route_series(spark, data_dir, differences=False)
    return f.df.select("route", f.bucket, *f.base, *f.catalog.average_names())


def event_features_job(spark: SparkSession, data_dir: str, width: int = 30) -> DataFrame:
    """The general feature set per route and bucket (81 features)."""
    f = _route_series(spark, data_dir) if width == 30 else event_features(
        requests_table(spark, data_dir), ("route",), width)
    return f.df.select("route", f.bucket, *f.feature_names)


def event_features_narrow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The narrow feature set per route and 30-second bucket (41 features)."""
    f = event_features(requests_table(spark, data_dir), ("route",), 30, spec=NARROW_SPEC)
    return f.df.select("route", f.bucket, *f.feature_names)


def route_traffic_history_job(spark: SparkSession, data_dir: str, width: int = 21_600) -> DataFrame:
    """Route traffic against its previous eight active buckets, warm-up removed.

    For each route and six-hour bucket: the counts, their lags, differences
    and trailing averages, for buckets with a full eight-bucket history.
    """
    f = event_features(requests_table(spark, data_dir), ("route",), width)
    return drop_warmup(f).select("route", f.bucket, *f.feature_names)


def request_bands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Control bands of requests per minute bucket for each route."""
    per_bucket = route_bucket_counts(bucketed_requests(requests_table(spark, data_dir), 60),
                                     bucket_column(60))
    return control_bands(per_bucket, "route", "requests")


def distinct_user_bands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Control bands of distinct users per minute bucket for each route."""
    r = bucketed_requests(requests_table(spark, data_dir), 60)
    per_bucket = (r.where(F.col("route").isNotNull()).groupBy("route", bucket_column(60))
                  .agg(F.count_distinct("user_id").alias("users")))
    return control_bands(per_bucket, "route", "users")


def user_mean_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's mean requests per active minute."""
    return user_mean_rate(bucketed_requests(requests_table(spark, data_dir), 60),
                          bucket_column(60))


def rate_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin histogram of the users' mean requests per active minute."""
    return equal_width_histogram(user_mean_rate_job(spark, data_dir), "mean_rate", 10)


def traffic_exploration(requests: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Per-route request and distinct-user bands from one pass over minute buckets.

    With ``out_dir``, also writes the exploration tables: the multi-width
    bucket labels, the per-user mean rates and their ten-bin histogram.
    """
    labelled = time_bucket_multi(with_epoch_seconds(requests), EXPLORATION_WIDTHS)
    minute = bucket_column(60)
    per_bucket = route_bucket_counts(labelled, minute)
    out = per_bucket.groupBy("route").agg(
        F.count(F.lit(1)).alias("buckets"),
        *band_columns("requests", ("mean_requests", "sd_requests", "request_lower", "request_upper")),
        *band_columns("users", ("mean_users", "sd_users", "user_lower", "user_upper")))
    if out_dir is not None:
        labelled.select("request_id", "ts_sec", *[bucket_column(w) for w in EXPLORATION_WIDTHS]) \
            .write.mode("overwrite").parquet(f"{out_dir}/bucket_labels")
        rates = user_mean_rate(labelled, minute)
        rates.write.mode("overwrite").parquet(f"{out_dir}/user_mean_rate")
        rates = requests.sparkSession.read.parquet(f"{out_dir}/user_mean_rate")
        equal_width_histogram(rates, "mean_rate", 10) \
            .write.mode("overwrite").parquet(f"{out_dir}/rate_histogram")
    return out


def traffic_exploration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploration report; side tables go to the session workspace."""
    return traffic_exploration(requests_table(spark, data_dir), fresh_workspace(spark, "traffic_exploration"))


def find_traffic_drops_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a route gets far fewer requests than usual at that time of day."""
    return find_traffic_drops(requests_table(spark, data_dir))


def distinct_user_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and approximate distinct users at five widths, from a stored table of ten-second results."""
    path = fresh_workspace(spark, "distinct_user_rollup")
    user_partials(requests_table(spark, data_dir)).write.parquet(path)
    return distinct_user_rollup(spark.read.parquet(path))
