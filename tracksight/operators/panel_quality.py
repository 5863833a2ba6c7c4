"""Auditing and repairing the account panel before it is labelled."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window, functions as F

from tracksight.operators import panel as P

#: Dates that cannot lie after the snapshot they are reported in.
EVENT_DATES = ("ftd_date", "last_pos_open_date", "last_logged_in")
BAND = 1.96
#: Measures whose total is the sum of the product types, and whether they can be negative.
SUMMED = {"amount_in_new_trades": False, "new_trades": False, "revenue": True}
EQUITY_COLUMNS = (*P.HOLDING_COLUMNS, P.EQUITY)
REPORT_SCHEMA = ("column_name string, rows bigint, missing bigint, missing_share double, future_dates bigint, "
                 "nonzero_mean double, nonzero_std double, outliers bigint")


def lies_ahead(name: str) -> Column:
    """True when a date's calendar day comes after the snapshot's."""
    return F.coalesce(F.to_date(name) > F.to_date(P.SNAPSHOT), F.lit(False))


def _missing(name: str) -> Column:
    return F.col(name).isNull() | F.isnan(name) if name in P.NUMERIC_COLUMNS else F.col(name).isNull()


def quality_report(panel: DataFrame) -> DataFrame:
    """One row per panel column: missing values, dates yet to come and outliers.

    Outliers are values outside the mean plus and minus 1.96 standard
    deviations of the column's values other than zero.  Two passes over the
    panel: one for all counts and moments, one that counts the values beyond
    each column's own limits.  Only one row of numbers for each pass is
    collected.
    """
    nonzero = {c: F.when(~_missing(c) & (F.col(c) != 0), F.col(c)) for c in P.NUMERIC_COLUMNS}
    first = panel.agg(
        F.count("*").alias("rows"), *[F.count_if(_missing(c)).alias(f"missing_{c}") for c in P.PANEL_COLUMNS],
        *[F.count_if(lies_ahead(c)).alias(f"ahead_{c}") for c in EVENT_DATES],
        *[measure(v).alias(f"{measure.__name__}_{c}") for c, v in nonzero.items()
          for measure in (F.avg, F.stddev_pop, F.min, F.max)]).first()
    beyond = []
    for c, v in nonzero.items():
        mean, std = first[f"avg_{c}"], first[f"stddev_pop_{c}"]
        # Equal values have no outliers, even where their mean is off by a rounding error.
        spread = mean is not None and first[f"min_{c}"] != first[f"max_{c}"]
        outside = (v < mean - BAND * std) | (v > mean + BAND * std) if spread else F.lit(False)
        beyond.append(F.count_if(outside).alias(c))
    outliers = panel.agg(*beyond).first()
    rows = first["rows"]
    report = []
    for c in P.PANEL_COLUMNS:
        missing, numeric = first[f"missing_{c}"], c in P.NUMERIC_COLUMNS
        report.append((c, rows, missing, missing / rows if rows else None,
                       first[f"ahead_{c}"] if c in EVENT_DATES else None,
                       *((first[f"avg_{c}"], first[f"stddev_pop_{c}"], outliers[c]) if numeric else (None,) * 3)))
    return panel.sparkSession.createDataFrame(report, REPORT_SCHEMA)


def _implied(measure: str, signed: bool) -> dict[str, Column]:
    """For each column of a measure, its value where it is the only one missing."""
    *types, total = [c for c in P.NUMERIC_COLUMNS if c.startswith(f"{measure}_")]
    missing = reduce(add, [F.col(c).isNull().cast("int") for c in (*types, total)])
    known = reduce(add, [F.coalesce(c, F.lit(0.0)) for c in types])
    out = {}
    for c in (*types, total):
        value = F.round(known if c == total else F.col(total) - known, 2) + F.lit(0.0)
        fits = F.col(c).isNull() & (missing == 1) & (F.lit(True) if signed else value >= 0)
        out[c] = F.when(fits, value).otherwise(F.col(c))
    return out


def _carried(column: str, earlier) -> Column:
    """A missing equity from the account's latest earlier month that has one."""
    known = F.when(F.col(column).isNotNull() & F.col(P.SNAPSHOT).isNotNull(), F.struct(P.SNAPSHOT, column))
    fits = F.col(column).isNull() & F.col(P.ACCOUNT).isNotNull() & F.col(P.SNAPSHOT).isNotNull()
    return F.when(fits, F.max(known).over(earlier)[column]).otherwise(F.col(column))


def repair_panel(panel: DataFrame) -> DataFrame:
    """The panel without repeated rows and with what can be repaired from earlier or related values.

    * Dates after the snapshot's day become null.
    * Where one of a measure's six product types or its total is missing, it is
      worked out from the others, unless an amount or number of trades would be
      negative.
    * A missing equity takes the account's value of the latest earlier month
      that has one, the largest if rows of that month differ.  Later months never
      change earlier ones.

    All repairs look at the values as they came.  ``repairs`` counts the changed
    cells of a row.  Copies are combined before accounts are brought together,
    and rows without an account are spread, so neither makes a hot account.
    """
    rows = panel.select(*[F.when(~_missing(c), F.col(c)).alias(c) if c in P.NUMERIC_COLUMNS else F.col(c)
                          for c in P.PANEL_COLUMNS]).distinct()
    spread = F.when(F.col(P.ACCOUNT).isNull(), F.xxhash64(*P.PANEL_COLUMNS))
    earlier = (Window.partitionBy(P.ACCOUNT, spread).orderBy(F.unix_micros(F.col(P.SNAPSHOT).cast("timestamp")))
               .rangeBetween(Window.unboundedPreceding, -1))
    repaired = {c: F.when(~lies_ahead(c), F.col(c)) for c in EVENT_DATES}
    repaired |= {c: _carried(c, earlier) for c in EQUITY_COLUMNS}
    for measure, signed in SUMMED.items():
        repaired |= _implied(measure, signed)
    both = rows.select(*P.PANEL_COLUMNS, *[value.alias(f"new_{c}") for c, value in repaired.items()])
    changed = reduce(add, [(~F.col(c).eqNullSafe(F.col(f"new_{c}"))).cast("int") for c in repaired])
    return both.select(*[F.col(f"new_{c}").alias(c) if c in repaired else F.col(c) for c in P.PANEL_COLUMNS],
                       changed.alias("repairs"))
