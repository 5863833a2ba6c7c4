"""Panel windows over rows with many exact copies equal windows over the original rows."""

import datetime as dt

import pandas as pd

from tracksight.operators import panel as P



def build(spark):
    """Account H has one row copied 40 times; G has a copied row and a missing value."""
    rows = []
    dates = [dt.datetime(2024, m, 1) for m in range(1, 9)]
    for acct, eqs, copies in [("H", [30.0, 28.0, 20.0, 26.0, 10.0, 40.0], {2: 40}),
                              ("G", [5.0, None, 50.0, 24.0, 100.0, 1.0], {0: 3, 4: 2})]:
        for i, e in enumerate(eqs):
            base = [0.0] * len(P.NUMERIC_COLUMNS)
            base[P.NUMERIC_COLUMNS.index("eom_equity")] = e
            base[0] = float(i)
            row = (acct, dates[i], *base)
            rows.extend([row] * copies.get(i, 1))
    schema = "account_id string, active_date timestamp_ntz, " + ", ".join(
        f"{c} double" for c in P.NUMERIC_COLUMNS)
    return spark.createDataFrame(rows, schema), rows


def brute_force(rows):
    cols = ["account_id", "active_date", *P.NUMERIC_COLUMNS]
    pdf = pd.DataFrame(rows, columns=cols).sort_values(
        ["account_id", "active_date", *P.NUMERIC_COLUMNS], kind="mergesort", na_position="first")
    g = pdf.groupby("account_id", sort=False)
    pdf["next"] = g["eom_equity"].shift(-1)
    pdf["lag1"] = g["eom_equity"].shift(1)
    pdf["lag3"] = g["eom_equity"].shift(3)
    pdf["avg"] = g["eom_equity"].transform(lambda s: s.rolling(4, min_periods=1).mean())
    return pdf


def multiset(frame, cols):
    def norm(v):
        if v is None or (not isinstance(v, str) and pd.isna(v)):
            return (0, 0)
        return (1, round(v, 9) if isinstance(v, float) else v)
    return sorted(tuple(norm(v) for v in r) for r in frame[cols].itertuples(index=False))


def test_labels_with_copies(spark):
    df, rows = build(spark)
    got = P.add_churn_labels(df).toPandas()
    want = brute_force(rows)
    got = got.rename(columns={"next_eom_equity": "next"})
    assert len(got) == len(rows)
    assert multiset(got, ["account_id", "active_date", "eom_equity", "next"]) == \
        multiset(want, ["account_id", "active_date", "eom_equity", "next"])


def test_features_with_copies(spark):
    df, rows = build(spark)
    feats = df.withColumns({"last_pos_open_date": df.active_date, "last_logged_in": df.active_date})
    got, _, _ = P.panel_features(feats)
    got = got.toPandas().rename(columns={"eom_equity_lag_1": "lag1", "eom_equity_lag_3": "lag3",
                                         "pred_moving_ave_eom_equity": "avg"})
    want = brute_force(rows)
    cols = ["account_id", "active_date", "eom_equity", "lag1", "lag3", "avg"]
    assert multiset(got, cols) == multiset(want, cols)


def test_copies_count_as_rows_but_not_as_dates(spark):
    df, rows = build(spark)
    short = [("K", dt.datetime(2024, m, 1), *([1.0] * len(P.NUMERIC_COLUMNS))) for m in (2, 3, 3, 4)]
    once = [("L", dt.datetime(2024, m, 1), *([1.0] * len(P.NUMERIC_COLUMNS))) for m in (2, 3, 4)]
    df = df.union(spark.createDataFrame(short + once, df.schema))
    gaps = {r.account_id: (r.n_rows, r.n_dates) for r in P.find_gap_accounts(df).collect()}
    assert gaps == {"K": (4, 3)}
    kept = P.exclude_gap_accounts(df)
    assert kept.count() == len(rows) + 3
    assert kept.where("account_id = 'K'").count() == 0
