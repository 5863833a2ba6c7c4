"""Comparing result tables from Spark and from a reference engine."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd


def spark_frame(df) -> pd.DataFrame:
    return df.toPandas()


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for c in out.columns:
        s = out[c]
        if len(s) and type(s.iloc[0]) is dt.date:
            s = pd.to_datetime(s)
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            out[c] = s.where(s.notna(), None)
    return out


def _missing(v) -> bool:
    try:
        return v is None or bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def _sort_key(frame: pd.DataFrame) -> pd.DataFrame:
    keys = frame.copy()
    for c in keys.columns:
        if keys[c].dtype.kind == "f":
            keys[c] = keys[c].round(6)
        keys[c] = keys[c].map(lambda v: (0, "") if _missing(v) else (1, v))
    return keys


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9,
                     atol: float = 1e-9, check_columns: bool = True) -> None:
    """Same multiset of rows, compared column by column after sorting."""
    if check_columns:
        assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    else:
        expected = expected[list(actual.columns)]
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a, e = _normalise(actual), _normalise(expected)
    a = a.iloc[_sort_key(a).apply(tuple, axis=1).argsort(kind="stable")].reset_index(drop=True) if len(a) else a
    e = e.iloc[_sort_key(e).apply(tuple, axis=1).argsort(kind="stable")].reset_index(drop=True) if len(e) else e
    for c in a.columns:
        av, ev = a[c].to_numpy(), e[c].to_numpy()
        if a[c].dtype.kind in "fiu" and e[c].dtype.kind in "fiu" or (
                a[c].dtype.kind == "f" or e[c].dtype.kind == "f"):
            av = pd.to_numeric(pd.Series(av), errors="coerce").to_numpy(dtype=float)
            ev = pd.to_numeric(pd.Series(ev), errors="coerce").to_numpy(dtype=float)
            both_nan = np.isnan(av) & np.isnan(ev)
            close = np.isclose(av, ev, rtol=rtol, atol=atol) | both_nan
            bad = np.where(~close)[0]
            assert len(bad) == 0, f"column {c}: {len(bad)} mismatches, first rows {bad[:5]}: {av[bad[:5]]} vs {ev[bad[:5]]}"
        else:
            mism = [i for i, (x, y) in enumerate(zip(av, ev))
                    if not (_missing(x) and _missing(y)) and (_missing(x) or _missing(y) or x != y)]
            assert not mism, f"column {c}: {len(mism)} mismatches, first {[(av[i], ev[i]) for i in mism[:3]]}"
