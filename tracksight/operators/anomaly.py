"""Turning anomaly scores into flags and ranked reports.

Scores follow the isolation-forest convention: lower is more anomalous.  A
row is flagged (-1) when its score is strictly below the contamination
quantile of the scores, otherwise it is +1.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tracksight.operators.ordered import running_totals
from tracksight.session import written_once

FLAGGED, NORMAL = -1, 1


def contamination_cut(scores: DataFrame, score: str, contamination: float,
                      exact: bool = True, accuracy: int = 10_000) -> Column:
    """The ``contamination`` quantile of the scores as a column.

    ``exact`` uses linear interpolation between the two closest order
    statistics (see ``exact_quantile``).  ``exact=False`` takes one pass with
    a sketch whose rank error is ``1/accuracy`` of the rows.
    """
    if not 0.0 <= contamination <= 1.0:
        raise ValueError("contamination must lie in [0, 1]")
    if exact:
        return F.lit(exact_quantile(scores, score, contamination)).cast("double")
    s = F.col(score).cast("double")
    return scores.select(F.percentile_approx(s, F.lit(contamination), F.lit(accuracy)).cast("double")).scalar()


def flag_below(scores: DataFrame, score: str, cut: Column | float, out: str = "flag") -> DataFrame:
    """``-1`` where the score is strictly below the cut, else ``+1``."""
    c = cut if isinstance(cut, Column) else F.lit(float(cut))
    return scores.withColumn(out, F.when(F.col(score) < c, F.lit(FLAGGED))
                             .otherwise(F.lit(NORMAL)).cast("int"))


def contamination_flag(scores: DataFrame, score: str, contamination: float,
                       out: str = "flag", exact: bool = True) -> DataFrame:
    return flag_below(scores, score, contamination_cut(scores, score, contamination, exact), out)


def anomaly_counts(flagged: DataFrame, dimensions: Sequence[str], flag: str = "flag",
                   out: str = "irregulations") -> DataFrame:
    """Flagged points per series, most first; series without flags are absent."""
    return (flagged.where(F.col(flag) == FLAGGED).groupBy(*dimensions)
            .agg(F.count(F.lit(1)).alias(out))
            .orderBy(F.desc(out), *[F.asc(d) for d in dimensions]))


def anomalous_series(flagged: DataFrame, dimensions: Sequence[str], flag: str = "flag",
                     out: str = "irregulations") -> DataFrame:
    """Full history of each series with at least one flag, with its flag count.

    Joins the scored rows to the per-series counts.  That table has one row
    per flagged series; when it is small AQE broadcasts it and the scored
    rows are not shuffled at all.
    """
    counts = (flagged.where(F.col(flag) == FLAGGED).groupBy(*dimensions)
              .agg(F.count(F.lit(1)).alias(out)))
    return flagged.join(counts, list(dimensions), "inner")


def exact_quantile(df: DataFrame, col: str, q: float) -> float | None:
    """The linear-interpolation ``q`` quantile of a column, exactly, as a number.

    Rows are counted per distinct value; running totals over those counts,
    taken in parallel ranges, say where the two order statistics lie.  NULLs
    are ignored; ``None`` if there are no values.
    """
    values = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    counts = written_once(values.groupBy("v").agg(F.count(F.lit(1)).alias("n")))
    n = counts.agg(F.sum("n")).first()[0]
    if n is None:
        return None
    place = q * (n - 1)
    low, high = (F.min(F.when(F.col("cum_n") > at, F.col("v"))) for at in (math.floor(place), math.ceil(place)))
    low, high = running_totals(counts, "v", ["n"]).agg(low, high).first()
    return low + (place - math.floor(place)) * (high - low)
