"""Retention of account cohorts over calendar months."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tracksight.functions.time import month_ordinal
from tracksight.operators import panel as P


def cohort_retention(panel: DataFrame, threshold: float = P.ACTIVE_EQUITY) -> DataFrame:
    """Share of each starting cohort that is active, by months since its start.

    An account is active in a month in which any of its rows holds at least
    ``threshold`` in equity, and its cohort is the first such month.  Every
    cohort has a row for each month up to the panel's latest, also where nobody
    is active.  An account can drop out and return.

    An account's months are one small set, combined before the shuffle, so
    repeated rows cost nothing there.
    """
    rows = panel.where(F.col(P.ACCOUNT).isNotNull() & F.col(P.SNAPSHOT).isNotNull()).select(
        P.ACCOUNT, month_ordinal(P.SNAPSHOT).alias("month"), P.EQUITY)
    latest = rows.select(F.max("month")).scalar()
    active = (F.col(P.EQUITY) >= threshold) & ~F.isnan(P.EQUITY)
    months = rows.where(active).groupBy(P.ACCOUNT).agg(F.collect_set("month").alias("months"))
    counts = (months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
              .groupBy("cohort", "month").agg(F.count("*").alias("active")))
    cohorts = counts.groupBy("cohort").agg(
        F.max(F.when(F.col("month") == F.col("cohort"), F.col("active"))).alias("accounts"),
        F.map_from_entries(F.collect_list(F.struct("month", "active"))).alias("by_month"))
    retained = F.coalesce(F.try_element_at("by_month", F.col("month")), F.lit(0))
    start = F.make_date(F.floor((F.col("cohort") - 1) / 12).cast("int"), F.pmod(F.col("cohort") - 1, F.lit(12)) + 1, F.lit(1))
    return (cohorts.withColumn("month", F.explode(F.sequence("cohort", latest)))
            .select(start.alias("cohort_month"), (F.col("month") - F.col("cohort")).cast("int").alias("months_since"),
                    "accounts", retained.alias("retained"), (retained / F.col("accounts")).alias("retention")))
