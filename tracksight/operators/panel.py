"""Monthly account panels: cleaning, gap checks, look-ahead labels, features.

A panel has one row per (account, month-end snapshot).  Uniqueness is not
enforced: repeated rows are kept, and ordering ties within an account are
broken by the numeric columns so that results are deterministic.

Exact copies of a row are collapsed before any per-account window: one
``groupBy`` over all columns (combined map-side, so a heavily copied row costs
one partial row per task) gives each distinct row its number of copies.  The
per-account windows then sort distinct rows only, which are bounded by the
number of snapshot dates however many copies an account has, and the result
is expanded back to one row per copy.  Leads, lags and averages of a copy
come from its own value and from the distinct rows before and after it, so
the expanded result equals the windows over the original rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tracksight.functions.naming import lag_name, panel_average_name, recency_name
from tracksight.functions.time import floor_days_between, month_ordinal
from tracksight.operators.history import FeatureCatalog, history_catalog

ACCOUNT = "account_id"
SNAPSHOT = "active_date"
EQUITY = "eom_equity"
NEXT_EQUITY = "next_eom_equity"
TARGET = "target"

#: Product types of the per-type columns, in table order.
PRODUCT_TYPES = ("copy", "real_stocks", "cfd_stocks", "real_crypto", "cfd_crypto", "fx_comm_ind")
#: Measure families; each has one column per product type and one total.
MEASURES = ("eom_equity", "amount_in_new_trades", "new_trades", "revenue")


def _family(measure: str) -> list[str]:
    total = measure if measure == "eom_equity" else f"{measure}_total"
    return [f"{measure}_{t}" for t in PRODUCT_TYPES] + [total]


#: The 28 numeric columns in table order.
NUMERIC_COLUMNS: tuple[str, ...] = tuple(c for m in MEASURES for c in _family(m))
#: Equity held per product type.
HOLDING_COLUMNS: tuple[str, ...] = tuple(f"eom_equity_{t}" for t in PRODUCT_TYPES)
#: Account attributes.
TEXT_COLUMNS = ("country", "channel", "first_instrument")
#: Text date columns and their formats.
DATE_FORMATS = {
    "active_date": "yyyy-MM-dd",
    "ftd_date": "yyyy-MM-dd",
    "last_pos_open_date": "yyyy-MM-dd HH:mm:ss",
    "last_logged_in": "yyyy-MM-dd HH:mm:ss",
}
#: Table columns in order.
PANEL_COLUMNS: tuple[str, ...] = (ACCOUNT, *DATE_FORMATS, *TEXT_COLUMNS, *NUMERIC_COLUMNS)
#: Dates whose distance to the snapshot is a feature.
RECENCY_COLUMNS = ("last_pos_open_date", "last_logged_in")
#: Equity at or above this counts as an active account.
ACTIVE_EQUITY = 25.0
#: Helper columns of the copy collapsing.
COPIES, COPY = "__copies", "__copy"


def account_order(numeric: Sequence[str] = NUMERIC_COLUMNS) -> list[Column]:
    """Snapshot date, then the numeric columns: ascending, NULLs first."""
    return [F.col(SNAPSHOT).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in numeric]]


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows in which every column is NULL."""
    return df.na.drop(how="all")


def parse_dates(df: DataFrame, formats: dict[str, str] | None = None) -> DataFrame:
    """Parse text date columns to ``timestamp_ntz``.

    Under ANSI mode text that does not match its format fails the job rather
    than turning into NULL.
    """
    formats = formats or DATE_FORMATS
    return df.withColumns({c: F.to_timestamp_ntz(F.col(c), F.lit(fmt))
                           for c, fmt in formats.items() if c in df.columns})


def load_panel(raw: DataFrame) -> DataFrame:
    """Blank rows dropped, date texts parsed; everything else unchanged."""
    return parse_dates(drop_empty_rows(raw))


def _gap_condition(n_rows: Column, n_dates: Column, null_dates: Column, min_m: Column,
                   max_m: Column, all_dates: Column) -> Column:
    consecutive = ((n_rows == n_dates) & (null_dates == 0)
                   & (n_dates == max_m - min_m + 1))
    return (n_dates < all_dates) & ~consecutive


def distinct_snapshot_dates(panel: DataFrame) -> Column:
    """Number of distinct non-null snapshot dates of the panel (scalar subquery)."""
    return panel.select(F.count_distinct(F.col(SNAPSHOT))).scalar()


def find_gap_accounts(panel: DataFrame) -> DataFrame:
    """Accounts whose monthly history has holes or repeated months.

    An account is returned when it has fewer distinct dates than the panel
    *and* its rows are not exactly one per month over a consecutive run.  A
    late start or an early end is not a gap; an account present on every
    date is exempt even with repeats.
    """
    m = month_ordinal(SNAPSHOT)
    per = (panel.where(F.col(ACCOUNT).isNotNull()).groupBy(ACCOUNT).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.col(SNAPSHOT)).alias("n_dates"),
        F.count_if(F.col(SNAPSHOT).isNull()).alias("null_dates"),
        F.min(m).alias("min_m"), F.max(m).alias("max_m")))
    gap = _gap_condition(F.col("n_rows"), F.col("n_dates"), F.col("null_dates"),
                         F.col("min_m"), F.col("max_m"), distinct_snapshot_dates(panel))
    return per.where(gap).select(ACCOUNT, "n_rows", "n_dates")


def collapse_copies(df: DataFrame) -> DataFrame:
    """One row per distinct row, with its number of copies in ``__copies``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(COPIES))


def expand_copies(collapsed: DataFrame) -> DataFrame:
    """One row per copy again; ``__copy`` numbers the copies from 0."""
    return collapsed.withColumn(COPY, F.explode(F.sequence(F.lit(0), F.col(COPIES) - 1)))


def _without_gap_accounts(collapsed: DataFrame, all_dates: Column) -> DataFrame:
    w = Window.partitionBy(ACCOUNT)
    m = month_ordinal(SNAPSHOT)
    gap = _gap_condition(
        F.sum(COPIES).over(w),
        F.size(F.collect_set(F.col(SNAPSHOT)).over(w)),
        F.sum(F.when(F.col(SNAPSHOT).isNull(), F.col(COPIES)).otherwise(F.lit(0))).over(w),
        F.min(m).over(w), F.max(m).over(w), all_dates)
    return (collapsed.where(F.col(ACCOUNT).isNotNull())
            .withColumn("__gap", gap).where(~F.col("__gap")).drop("__gap"))


def exclude_gap_accounts(panel: DataFrame) -> DataFrame:
    """Rows of accounts with a non-null id and no gap; all columns unchanged.

    Only dates and ids are shuffled to find the gaps; the panel itself is not
    while the list of gap accounts is small enough for Spark to broadcast.
    """
    gaps = find_gap_accounts(panel).select(ACCOUNT)
    return panel.where(F.col(ACCOUNT).isNotNull()).join(gaps, ACCOUNT, "left_anti").select(*panel.columns)


def churn_label(current: Column, upcoming: Column, threshold: float = ACTIVE_EQUITY) -> Column:
    """1: falls below the threshold next month; -1: below now and next; else 0.

    NULL when there is no next value.  A missing current value counts as 0.
    """
    t = F.lit(threshold)
    return (F.when(upcoming.isNull(), F.lit(None))
            .when((current >= t) & (upcoming < t), F.lit(1))
            .when((current < t) & (upcoming < t), F.lit(-1))
            .otherwise(F.lit(0))).cast("int")


def _label_collapsed(collapsed: DataFrame, months_ahead: int, threshold: float) -> DataFrame:
    """Next value and label of every copy, from windows over distinct rows.

    Copies are adjacent in the account order.  Copy ``j`` of a row with ``m``
    copies sees ``m - 1 - j`` further copies of itself before the next
    distinct row, so its value ``months_ahead`` rows later is its own value
    when ``months_ahead < m - j``, and otherwise that of a later distinct row,
    found by a lead over distinct rows after subtracting their copies.
    """
    w = Window.partitionBy(ACCOUNT).orderBy(*account_order())
    ahead = {f"__next{i}": F.lead(F.col(EQUITY), i).over(w) for i in range(1, months_ahead + 1)}
    copies_ahead = {f"__copies{i}": F.lead(F.col(COPIES), i).over(w)
                    for i in range(1, months_ahead + 1)}
    expanded = expand_copies(collapsed.select("*", *[c.alias(n) for n, c in ahead.items()],
                                              *[c.alias(n) for n, c in copies_ahead.items()]))
    remaining = F.col(COPIES) - 1 - F.col(COPY)
    upcoming = F.when(F.lit(months_ahead) <= remaining, F.col(EQUITY))
    passed = remaining
    for i in range(1, months_ahead + 1):
        # rows still to skip after the copies of this row and of i - 1 later distinct rows
        upcoming = upcoming.when(F.lit(months_ahead) <= passed + F.col(f"__copies{i}"),
                                 F.col(f"__next{i}"))
        passed = passed + F.col(f"__copies{i}")
    return (expanded.withColumn(NEXT_EQUITY, upcoming)
            .withColumn(TARGET, churn_label(F.col(EQUITY), F.col(NEXT_EQUITY), threshold)))


def add_churn_labels(panel: DataFrame, months_ahead: int = 1,
                     threshold: float = ACTIVE_EQUITY) -> DataFrame:
    """``next_eom_equity`` (``months_ahead`` rows later) and ``target``."""
    out = _label_collapsed(collapse_copies(panel), months_ahead, threshold)
    return out.select(*panel.columns, NEXT_EQUITY, TARGET)


def labelled_without_gaps(loaded: DataFrame, months_ahead: int = 1,
                          threshold: float = ACTIVE_EQUITY) -> DataFrame:
    """Gap accounts removed and every remaining row labelled, in one pass per account."""
    kept = _without_gap_accounts(collapse_copies(loaded), distinct_snapshot_dates(loaded))
    out = _label_collapsed(kept, months_ahead, threshold)
    return out.select(*loaded.columns, NEXT_EQUITY, TARGET)


def eligible_rows(labelled: DataFrame, active_only: bool = False) -> DataFrame:
    """Rows with a next value and a 0/1 label; optionally only active accounts."""
    cond = F.col(NEXT_EQUITY).isNotNull() & (F.col(TARGET) >= 0)
    if active_only:
        cond = cond & (F.col(EQUITY) >= F.lit(ACTIVE_EQUITY))
    return labelled.where(cond)


def prepare_panel(loaded: DataFrame, months_ahead: int = 1) -> DataFrame:
    """Labelled churn panel: gap accounts removed, labelled, eligible rows kept."""
    return eligible_rows(labelled_without_gaps(loaded, months_ahead))


def recency_columns(snapshot: str = SNAPSHOT,
                    dates: Sequence[str] = RECENCY_COLUMNS) -> dict[str, Column]:
    """Whole days from each date to the snapshot, floored; negative if later."""
    return {recency_name(snapshot, d): floor_days_between(F.col(d), F.col(snapshot))
            for d in dates}


def _q(name: str) -> str:
    return f"`{name}`"


def panel_features(labelled: DataFrame, features: Sequence[str] = NUMERIC_COLUMNS,
                   lags: int = 3) -> tuple[DataFrame, FeatureCatalog, tuple[str, ...]]:
    """Lags 1..``lags``, the average over the current row and its lags, and recency.

    Lags count rows, so a month removed earlier is skipped.  Windows run over
    distinct rows.  For copy ``j`` of a row, the ``r``-th row before it is
    its own copy when ``r <= j``, else the first earlier distinct row whose
    running copy count reaches ``r - j``; the average over the current row
    and ``lags`` earlier rows weighs each earlier distinct row by how many of
    its copies fall in that frame.  All of it is plain column arithmetic,
    written as SQL text so that the hundreds of expressions cost one call
    each projection instead of one per expression node.
    Returns the frame, the history catalog and the names of the recency columns.
    """
    catalog = history_catalog(features, lags, panel_average=True)
    order = ", ".join([f"{_q(SNAPSHOT)} ASC NULLS FIRST",
                       *[f"{_q(c)} ASC NULLS FIRST" for c in NUMERIC_COLUMNS]])
    win = f"OVER (PARTITION BY {_q(ACCOUNT)} ORDER BY {order})"
    prev = []
    for p in range(1, lags + 1):
        prev.append(f"lag({COPIES}, {p}) {win} AS __c{p}")
        prev.extend(f"lag({_q(f)}, {p}) {win} AS `__v{p}__{f}`" for f in features)
    staged = collapse_copies(labelled).selectExpr("*", *prev)
    helpers = []
    for p in range(1, lags + 1):
        helpers.append(" + ".join(f"__c{i}" for i in range(1, p + 1)) + f" AS __reach{p}")
    need = f"greatest({lags} - {COPY}, 0)"
    used = "0"
    for p in range(1, lags + 1):
        helpers.append(f"coalesce(least(__c{p}, {need} - ({used})), 0) AS __w{p}")
        used = f"{used} + coalesce(least(__c{p}, {need} - ({used})), 0)"
    helpers.append(f"least({COPY} + 1, {lags + 1}) AS __own")
    expanded = expand_copies(staged).selectExpr("*", *helpers)
    out: dict[str, str] = {}
    for f in features:
        x = _q(f)
        for k in range(1, lags + 1):
            cases = " ".join(f"WHEN {k} - {COPY} <= __reach{p} THEN `__v{p}__{f}`"
                             for p in range(1, lags + 1))
            out[lag_name(f, k)] = f"CASE WHEN {COPY} >= {k} THEN {x} {cases} END"
        num = " + ".join([*[f"coalesce(__w{p} * `__v{p}__{f}`, 0D)" for p in range(lags, 0, -1)],
                          f"coalesce(__own * {x}, 0D)"])
        den = " + ".join([*[f"IF(`__v{p}__{f}` IS NULL, 0, __w{p})" for p in range(lags, 0, -1)],
                          f"IF({x} IS NULL, 0, __own)"])
        out[panel_average_name(f)] = f"CASE WHEN ({den}) > 0 THEN ({num}) / ({den}) END"
    recency = recency_columns()
    ordered = [*catalog.lag_names(), *catalog.average_names()]
    df = expanded.selectExpr(*[_q(c) for c in labelled.columns],
                             *[f"{out[n]} AS {_q(n)}" for n in ordered]) \
        .select("*", *[c.alias(n) for n, c in recency.items()])
    return df, catalog, tuple(recency)
