"""Operators on small hand-built tables with known answers, including odd rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tracksight.operators import anomaly, evaluation, panel as P, profiling
from tracksight.operators.aggregate import GENERAL_SPEC, bucket_aggregate
from tracksight.operators.buckets import time_bucket, time_bucket_multi
from tracksight.operators.dedup import dedup_requests
from tracksight.operators.history import add_history


def col(df, name, order):
    return [r[name] for r in df.orderBy(order).collect()]


@pytest.mark.parametrize("width,times,labels", [
    (30, [100, 129, 130, 159, 160, 250], [115, 115, 145, 145, 175, 265]),
    (5, [100, 104, 105], [103, 103, 108]),
    (1, [100], [101]),
])
def test_bucket_midpoints(spark, width, times, labels):
    df = spark.createDataFrame([(t,) for t in times], "ts_sec long")
    out = time_bucket(df, width, out="b")
    assert col(out, "b", "ts_sec") == labels


def test_buckets_share_the_anchor(spark):
    df = spark.createDataFrame([(107,), (171,), (400,)], "ts_sec long")
    out = time_bucket_multi(df, [10, 60]).orderBy("ts_sec").collect()
    assert [r["interval_window_10_sec"] for r in out] == [112, 172, 402]
    assert [r["interval_window_60_sec"] for r in out] == [137, 197, 377]


def test_width_must_be_positive(spark):
    df = spark.createDataFrame([(1,)], "ts_sec long")
    with pytest.raises(ValueError):
        time_bucket(df, 0)


def test_aggregate_counts_null_users_in_size_only(spark):
    df = spark.createDataFrame([("r", 1, "a"), ("r", 1, "a"), ("r", 1, "b"), ("r", 1, None),
                                ("q", 1, None), (None, 1, "a")],
                               "route string, b long, user_id string")
    agg = bucket_aggregate(df, ["route"], "b", GENERAL_SPEC).df
    rows = {r["route"]: r for r in agg.collect()}
    assert set(rows) == {"r", "q"}
    r, q = rows["r"], rows["q"]
    assert (r.user_id_size, r.user_id_nunique, r.route_size, r.route_nunique) == (4, 2, 4, 1)
    assert r.requests_per_user == 2.0
    assert (q.user_id_size, q.user_id_nunique, q.requests_per_user) == (1, 0, None)


def test_lags_differences_and_averages_count_rows(spark):
    df = spark.createDataFrame([("r", 115, 2), ("r", 145, 4), ("r", 265, 9), ("r", 295, 1),
                                ("s", 115, 7)], "route string, b long, n long")
    out, cat = add_history(df, ["route"], ["b"], ["n"], lags=8, differences=True, lengths=(3,))
    r = out.where("route = 'r'")
    assert col(r, "n_lag_1", "b") == [None, 2, 4, 9]
    assert col(r, "diff_n_lag_1", "b") == [None, 2, 5, -8]
    assert col(r, "pred_moving_ave_n_3", "b") == pytest.approx([2, 3, 5, 14 / 3])
    assert col(out.where("route = 's'"), "n_lag_1", "b") == [None]
    assert cat.lag_names()[:2] == ("n_lag_1", "n_lag_2")


def test_later_rows_do_not_change_earlier_features(spark):
    base = [("r", b, n) for b, n in [(1, 3), (2, 5), (3, 8), (4, 1)]]
    a = spark.createDataFrame(base, "route string, b long, n long")
    b = spark.createDataFrame(base[:3] + [("r", 4, 100), ("r", 5, 7)], "route string, b long, n long")
    fa, _ = add_history(a, ["route"], ["b"], ["n"], lags=2, differences=True, lengths=(3,))
    fb, _ = add_history(b, ["route"], ["b"], ["n"], lags=2, differences=True, lengths=(3,))
    early = lambda f: [tuple(r) for r in f.where("b <= 3").orderBy("b").collect()]
    assert early(fa) == early(fb)


def test_control_band(spark):
    df = spark.createDataFrame([("r", i, n) for i, n in enumerate([2, 4, 4, 4, 5, 5, 7, 9])],
                               "route string, b long, requests long")
    r = profiling.control_bands(df, "route", "requests").first()
    assert (r.buckets, r.mean_requests, r.sd_requests) == (8, 5.0, 2.0)
    assert r.lower_band == pytest.approx(1.08) and r.upper_band == pytest.approx(8.92)


@pytest.mark.parametrize("values,bins", [([0.0, 1.0, 5.0, 10.0], [1, 2, 6, 10]), ([1.0], [6])])
def test_histogram_bins(spark, values, bins):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    h = profiling.equal_width_histogram(df, "v", 10).orderBy("bin").collect()
    assert len(h) == 10 and sum(r.users for r in h) == len(values)
    assert sorted(b for r in h for b in [r.bin] * r.users) == sorted(bins)


def month(m, y=2024):
    nxt = dt.datetime(y + (m // 12), m % 12 + 1, 1)
    return nxt - dt.timedelta(days=1)


def panel_rows(spec):
    rows = []
    for acct, months in spec.items():
        for m in months:
            rows.append((acct, month(m), 100.0))
    return rows


def test_gap_accounts(spark):
    spec = {"A": [1, 2, 3, 4], "B": [2, 3], "C": [1, 3], "D": [1, 1, 2], "E": [1, 1, 2, 3, 4],
            "F": [4]}
    df = spark.createDataFrame(panel_rows(spec), "account_id string, active_date timestamp_ntz, eom_equity double")
    assert sorted(r.account_id for r in P.find_gap_accounts(df).collect()) == ["C", "D"]
    kept = P.exclude_gap_accounts(df.union(spark.createDataFrame([(None, month(1), 1.0)], df.schema)))
    assert sorted({r.account_id for r in kept.collect()}) == ["A", "B", "E", "F"]


def test_churn_labels_and_panel_features(spark):
    eq = [100.0, 25.0, 24.99, 10.0, 30.0, None, 5.0, 50.0]
    schema = "account_id string, active_date timestamp_ntz, " + ", ".join(
        f"{c} double" for c in P.NUMERIC_COLUMNS)
    rows = [("X", month(m + 1), *[e if c == "eom_equity" else 0.0 for c in P.NUMERIC_COLUMNS])
            for m, e in enumerate(eq)]
    df = spark.createDataFrame(rows, schema)
    labelled = P.add_churn_labels(df)
    assert col(labelled, "target", "active_date") == [0, 1, -1, 0, None, 0, 0, None]
    kept = P.eligible_rows(labelled)
    assert [r.active_date.month for r in kept.orderBy("active_date").collect()] == [1, 2, 4, 6, 7]
    feats, _, _ = P.panel_features(kept.drop("target", "next_eom_equity").withColumns({
        "last_pos_open_date": F.col("active_date"), "last_logged_in": F.col("active_date")}))
    assert col(feats, "eom_equity_lag_1", "active_date") == [None, 100, 25, 10, None]
    assert col(feats, "pred_moving_ave_eom_equity", "active_date") == pytest.approx(
        [100, 62.5, 45, 45, 40 / 3])


def test_recency_floors_elapsed_days(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 31), dt.datetime(2024, 1, 30, 12)),
                                (dt.datetime(2024, 1, 31), dt.datetime(2024, 1, 31, 12))],
                               "active_date timestamp_ntz, last_logged_in timestamp_ntz")
    rec = P.recency_columns(dates=["last_logged_in"])
    out = df.select(*[c.alias(n) for n, c in rec.items()]).collect()
    assert [r[0] for r in out] == [0, -1]


def split_input(spark, counts):
    rows = [(d, i) for d, n in enumerate(counts) for i in range(n)]
    return spark.createDataFrame(rows, "d int, i int")


SCORED = [(0.9, 1), (0.8, 0), (0.7, 0), (0.6, 1), (0.2, 0)]


def scored_df(spark, rows=SCORED):
    return spark.createDataFrame([(s, y, "train") for s, y in rows], "score double, label int, split string")


def test_best_f1_threshold_takes_lowest_tie(spark):
    r = evaluation.best_f1_threshold(scored_df(spark)).first()
    assert r.threshold == 0.6 and r.f1 == pytest.approx(2 / 3)


def test_metrics_at_threshold(spark):
    df = scored_df(spark)
    c = evaluation.confusion_counts(df, 0.8).first()
    assert (c.tp, c.fp, c.fn, c.tn) == (1, 1, 1, 2)
    m = evaluation.classification_metrics(df, 0.8).first()
    assert m.accuracy == pytest.approx(0.6) and m.f1 == pytest.approx(0.5)
    a = evaluation.roc_auc(df, 0.8).first()
    assert a.auc_hard == pytest.approx(7 / 12) and a.auc_score == pytest.approx(2 / 3)
    cells = evaluation.confusion_matrix(df, 0.8).collect()
    assert len(cells) == 4 and sum(r.rows for r in cells) == 5


def test_auc_is_null_without_both_classes(spark):
    df = scored_df(spark, [(0.3, 1), (0.4, 1)])
    assert evaluation.auc_of_scores(df).first().auc_score is None


def roc_points_by_definition(rows):
    scores = sorted({s for s, _ in rows}, reverse=True)
    P_ = sum(y for _, y in rows)
    N_ = len(rows) - P_
    tps = [sum(1 for s, y in rows if s >= t and y == 1) for t in scores]
    fps = [sum(1 for s, y in rows if s >= t and y == 0) for t in scores]
    keep = [0] + [i for i in range(1, len(scores) - 1)
                  if fps[i + 1] - 2 * fps[i] + fps[i - 1] or tps[i + 1] - 2 * tps[i] + tps[i - 1]] \
        + [len(scores) - 1]
    return [(None, 0.0, 0.0)] + [(scores[i], fps[i] / N_, tps[i] / P_) for i in sorted(set(keep))]


def test_roc_curve_thins_collinear_points(spark):
    rows = [(0.9, 1), (0.8, 1), (0.7, 1), (0.6, 0), (0.5, 0), (0.4, 1), (0.4, 0), (0.3, 0), (0.1, 1)]
    got = evaluation.roc_curve(scored_df(spark, rows), ranges=3).collect()
    got = sorted([(r.threshold, r.fpr, r.tpr) for r in got], key=lambda p: (p[0] is not None, -(p[0] or 0)))
    assert got == roc_points_by_definition(rows)


def test_running_totals_match_cumulative_sums(spark):
    import random
    rnd = random.Random(7)
    rows = [(i * 0.37 % 11.0, rnd.randint(0, 5)) for i in range(300)]
    df = spark.createDataFrame(rows, "k double, v long").groupBy("k").agg(F.sum("v").alias("v"))
    from tracksight.operators.ordered import running_totals, with_previous
    got = {r.k: r.cum_v for r in running_totals(df, "k", ["v"], ranges=7).collect()}
    acc, want = 0, {}
    for k, v in sorted((r.k, r.v) for r in df.collect()):
        acc += v
        want[k] = acc
    assert got == want
    prev = {r.k: r.prev_v for r in with_previous(df, "k", ["v"], ranges=7).collect()}
    ordered = sorted((r.k, r.v) for r in df.collect())
    assert prev[ordered[0][0]] is None
    assert all(prev[ordered[i][0]] == ordered[i - 1][1] for i in range(1, len(ordered)))


def test_contamination_cut_interpolates(spark):
    df = spark.createDataFrame([(s,) for s in [-0.9, -0.8, -0.7, -0.4]], "s double")
    out = anomaly.contamination_flag(df, "s", 0.1).orderBy("s").collect()
    assert [r.flag for r in out] == [-1, 1, 1, 1]
    cut = df.select(anomaly.contamination_cut(df, "s", 0.1)).first()[0]
    assert cut == pytest.approx(-0.87)
    same = spark.createDataFrame([(-0.5,)] * 5, "s double")
    assert all(r.flag == 1 for r in anomaly.contamination_flag(same, "s", 0.1).collect())


def test_holdings_and_profiles(spark):
    df = spark.createDataFrame([(0.0, "a"), (10.0, "a"), (20.0, "b"), (None, "c"), (None, None)],
                               "h double, c string")
    assert profiling.column_totals(df, ["h"]).first().total == 30.0
    assert profiling.column_nonzero_means(df, ["h"]).first().mean_nonzero == 15.0
    prof = profiling.categorical_profile(df, ["c"]).first()
    assert (prof.non_null, prof.distinct_values, prof.top_value, prof.top_freq) == (4, 3, "a", 2)
    shares = profiling.top_value_shares(df, ["c"], 2).orderBy("rank").collect()
    assert [(r.value, r.share) for r in shares] == [("a", 0.5), ("b", 0.25)]


def test_dedup_keeps_first_arrival_with_null_tie_breaks(spark):
    t1, t2 = dt.datetime(2026, 2, 1, 0, 0, 1), dt.datetime(2026, 2, 1, 0, 0, 2)
    rows = [("x", 5.0, "u", "/b", "GET", 200, 3, t2),
            ("x", 6.0, "u", "/a", "GET", 200, 3, t1),
            ("x", 6.0, "u", None, "GET", 500, 3, t1),
            ("y", 1.0, None, "/a", "GET", 200, None, t1),
            ("y", 1.0, "v", "/a", "GET", 200, None, t1)]
    df = spark.createDataFrame(rows, "request_id string, ts double, user_id string, route string, "
                                     "method string, status int, latency_ms int, ingest_time timestamp")
    out = {r.request_id: r for r in dedup_requests(df).collect()}
    assert out["x"].route is None and out["x"].status == 500
    assert out["y"].user_id is None
    assert dedup_requests(df).columns == df.columns


def test_exact_quantile_equals_percentile(spark):
    df = spark.range(20_000).select(((F.col("id") * 7919) % 10_007 / 3.0).alias("s"))
    want = df.agg(F.percentile("s", F.lit(0.003))).first()[0]
    got = anomaly.exact_quantile(df, "s", 0.003)
    assert got == pytest.approx(want, abs=1e-12)
    assert anomaly.exact_quantile(df, "s", 0.5) == pytest.approx(
        df.agg(F.percentile("s", F.lit(0.5))).first()[0], abs=1e-12)


def test_profile_defaults_to_text_columns(spark):
    df = spark.createDataFrame([("a", 1.0, "x"), ("b", 2.0, None)], "p string, v double, q string")
    assert sorted(r.column_name for r in profiling.categorical_profile(df).collect()) == ["p", "q"]


def test_confusion_matrix_lists_groups_without_rows(spark):
    from tracksight.operators import evaluation
    scored = spark.createDataFrame([("train", 0.9, 1)], "split string, score double, label int")
    cells = evaluation.confusion_matrix(scored, 0.5, groups=("train", "validation")).collect()
    assert len(cells) == 8 and sum(r["rows"] for r in cells) == 1
