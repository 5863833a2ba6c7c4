"""History features within ordered series: lags, differences, averages, leads.

All features of one call share one ``Window.partitionBy(keys).orderBy(order)``
and are built in a single ``select``, so Spark plans one exchange, one sort
and one ``Window`` operator for the whole family.  Lags count *rows*, not
time: in a bucketed series with empty buckets, lag 1 is the previous active
bucket however old it is.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.window import WindowSpec

from tracksight.functions.naming import (
    diff_name, lag_name, moving_average_name, panel_average_name,
)


@dataclass(frozen=True)
class FeatureCatalog:
    """Ordered names of generated features, grouped by base feature."""
    lags: dict[str, tuple[str, ...]] = field(default_factory=dict)
    differences: dict[str, tuple[str, ...]] = field(default_factory=dict)
    averages: dict[str, tuple[str, ...]] = field(default_factory=dict)

    def all_names(self) -> tuple[str, ...]:
        out: list[str] = []
        for group in (self.lags, self.differences, self.averages):
            for names in group.values():
                out.extend(names)
        return tuple(out)

    def lag_names(self) -> tuple[str, ...]:
        return tuple(n for names in self.lags.values() for n in names)

    def difference_names(self) -> tuple[str, ...]:
        return tuple(n for names in self.differences.values() for n in names)

    def average_names(self) -> tuple[str, ...]:
        return tuple(n for names in self.averages.values() for n in names)


def series_window(keys: Sequence[str], order: Sequence[str | Column]) -> WindowSpec:
    """Rows of one series in ascending order (NULLs first)."""
    return Window.partitionBy(*keys).orderBy(*order)


def history_columns(keys: Sequence[str], order: Sequence[str | Column],
                    features: Sequence[str], lags: int = 0,
                    differences: bool = False,
                    lengths: Sequence[int] = (),
                    panel_average: bool = False) -> tuple[dict[str, Column], dict[str, Column],
                                                          FeatureCatalog]:
    """Column expressions of a history-feature family, and their catalog.

    * ``{f}_lag_{k}`` for k = 1..lags
    * ``diff_{f}_lag_{k}`` = f minus its lag k (not a k-th order difference)
    * ``pred_moving_ave_{f}_{L}``: mean of the current row and the ``L - 1``
      rows before it, NULLs skipped, so early rows get a partial mean.  A
      length above ``lags + 1`` is capped there, as only that much history is
      materialised as lag features.
    * ``pred_moving_ave_{f}``: mean of the current row and all ``lags`` lags.

    Returns the window columns, the columns derived from them (differences
    refer to the lag columns by name, so each lag is computed once) and the
    catalog.
    """
    if lags < 0:
        raise ValueError("lags must be non-negative")
    for length in lengths:
        if length < 1:
            raise ValueError("moving-average lengths must be at least 1")
    catalog = history_catalog(features, lags, differences, lengths, panel_average)
    if all(isinstance(o, str) for o in order):
        return (*_history_sql(keys, order, features, lags, differences, lengths, panel_average),
                catalog)
    w = series_window(keys, order)
    window_cols: dict[str, Column] = {}
    derived: dict[str, Column] = {}
    for f in features:
        for k in range(1, lags + 1):
            window_cols[lag_name(f, k)] = F.lag(F.col(f), k).over(w)
            if differences:
                derived[diff_name(f, k)] = F.col(f) - F.col(lag_name(f, k))
        for length in lengths:
            span = min(length, lags + 1) if lags else length
            window_cols[moving_average_name(f, length)] = F.avg(F.col(f)).over(
                w.rowsBetween(-(span - 1), Window.currentRow))
        if panel_average:
            window_cols[panel_average_name(f)] = F.avg(F.col(f)).over(
                w.rowsBetween(-lags, Window.currentRow))
    return window_cols, derived, catalog


def _history_sql(keys: Sequence[str], order: Sequence[str], features: Sequence[str], lags: int,
                 differences: bool, lengths: Sequence[int],
                 panel_average: bool) -> tuple[dict[str, Column], dict[str, Column]]:
    """The same columns as SQL text: one JVM call per column instead of one per node."""
    def q(name: str) -> str:
        return f"`{name}`"

    spec = (f"PARTITION BY {', '.join(map(q, keys))} "
            f"ORDER BY {', '.join(q(o) + ' ASC NULLS FIRST' for o in order)}")
    window_cols: dict[str, Column] = {}
    derived: dict[str, Column] = {}
    for f in features:
        for k in range(1, lags + 1):
            window_cols[lag_name(f, k)] = F.expr(f"lag({q(f)}, {k}) OVER ({spec})")
            if differences:
                derived[diff_name(f, k)] = F.expr(f"{q(f)} - {q(lag_name(f, k))}")
        for length in lengths:
            span = min(length, lags + 1) if lags else length
            window_cols[moving_average_name(f, length)] = F.expr(
                f"avg({q(f)}) OVER ({spec} ROWS BETWEEN {span - 1} PRECEDING AND CURRENT ROW)")
        if panel_average:
            window_cols[panel_average_name(f)] = F.expr(
                f"avg({q(f)}) OVER ({spec} ROWS BETWEEN {lags} PRECEDING AND CURRENT ROW)")
    return window_cols, derived


def history_catalog(features: Sequence[str], lags: int = 0, differences: bool = False,
                    lengths: Sequence[int] = (), panel_average: bool = False) -> FeatureCatalog:
    """The names :func:`history_columns` generates, without building any column."""
    cat_lags = {f: tuple(lag_name(f, k) for k in range(1, lags + 1)) for f in features}
    cat_diffs = {f: tuple(diff_name(f, k) for k in range(1, lags + 1))
                 for f in features} if differences else {}
    cat_avgs = {}
    for f in features:
        names = [moving_average_name(f, n) for n in lengths]
        if panel_average:
            names.append(panel_average_name(f))
        if names:
            cat_avgs[f] = tuple(names)
    return FeatureCatalog(cat_lags, cat_diffs, cat_avgs)


def add_history(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                features: Sequence[str], lags: int = 0, differences: bool = False,
                lengths: Sequence[int] = (),
                panel_average: bool = False) -> tuple[DataFrame, FeatureCatalog]:
    """Append a history-feature family to ``df``: one ``Window``, then one projection."""
    window_cols, derived, catalog = history_columns(keys, order, features, lags, differences,
                                                    lengths, panel_average)
    out = df.select("*", *[c.alias(n) for n, c in window_cols.items()])
    if derived:
        out = out.select("*", *[c.alias(n) for n, c in derived.items()])
    return out, catalog


def lag_features(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                 features: Sequence[str], lags: int) -> tuple[DataFrame, FeatureCatalog]:
    """Lags 1..``lags`` of each feature within each series."""
    return add_history(df, keys, order, features, lags=lags)


def lag_differences(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                    features: Sequence[str], lags: int) -> tuple[DataFrame, FeatureCatalog]:
    """``f - lag_k(f)`` for k = 1..``lags``; NULL when either side is NULL."""
    out, catalog = add_history(df, keys, order, features, lags=lags, differences=True)
    return out.select(*df.columns, *catalog.difference_names()), \
        FeatureCatalog(differences=catalog.differences)


def moving_averages(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                    features: Sequence[str], lengths: Sequence[int],
                    lags: int | None = None) -> tuple[DataFrame, FeatureCatalog]:
    """Trailing means over ``L`` rows for each length ``L``."""
    depth = lags if lags is not None else max(lengths) - 1
    out, catalog = add_history(df, keys, order, features, lags=depth, lengths=lengths)
    return out.select(*df.columns, *catalog.average_names()), \
        FeatureCatalog(averages=catalog.averages)


def lead_value(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
               feature: str, steps: int = 1, out: str | None = None) -> DataFrame:
    """The value of ``feature`` ``steps`` rows later in the series."""
    w = series_window(keys, order)
    return df.withColumn(out or f"next_{feature}", F.lead(F.col(feature), steps).over(w))
