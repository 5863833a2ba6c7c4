"""Hours in which a route gets far fewer requests than usual at that time of day."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

HOUR = 3_600
BAND = 1.96


def find_traffic_drops(requests: DataFrame) -> DataFrame:
    """Hours whose request count lies below the mean minus 1.96 deviations of their route and hour of the day.

    Every route has a count for every hour of the log, 0 where it has no
    requests, so a route that falls silent is found.  Silent hours are never
    stored: a route's hours with requests are collected for each hour of the
    day, at most one for each day, and the others are known from the log's
    first and last hour.  They only become rows where 0 is below the band.
    """
    hour = (F.floor(F.floor("ts") / HOUR)).cast("bigint")
    ends = requests.agg(F.min(hour).alias("first"), F.max(hour).alias("last"))
    first, last = ends.select("first").scalar(), ends.select("last").scalar()
    counts = (requests.where(F.col("route").isNotNull()).groupBy("route", hour.alias("hour")).agg(F.count("*").alias("requests")))
    days = counts.groupBy("route", F.pmod("hour", F.lit(24)).alias("time")).agg(
        F.collect_list(F.struct("hour", "requests")).alias("active"),
        F.sum("requests").cast("decimal(38,0)").alias("total"),
        F.sum(F.col("requests").cast("decimal(19,0)") * F.col("requests")).cast("decimal(38,0)").alias("squares"),
        first.alias("first"), last.alias("last"))
    start = F.col("first") + F.pmod(F.col("time") - F.col("first"), F.lit(24))
    hours = days.withColumn("start", start).withColumn("n", F.floor((F.col("last") - F.col("start")) / 24) + 1)
    # Whole numbers up to the root, so equal counts have no deviation at all.
    spread = (F.col("n") * F.col("squares") - F.col("total") * F.col("total")).cast("double")
    band = (hours.withColumn("expected", F.col("total").cast("double") / F.col("n"))
            .withColumn("lower_band", F.col("expected") - BAND * F.sqrt(spread) / F.col("n")).where("lower_band > 0"))
    silent = F.array_except(F.sequence("start", "last", F.lit(24)), F.transform("active", lambda a: a["hour"]))
    low = F.concat(F.filter("active", lambda a: a["requests"] < F.col("lower_band")),
                   F.transform(silent, lambda h: F.struct(h.alias("hour"), F.lit(0).cast("bigint").alias("requests"))))
    return band.select("route", "expected", "lower_band", F.explode(low).alias("low")).select(
        "route", F.timestamp_seconds(F.col("low.hour") * HOUR).alias("hour_start"), "low.requests", "expected", "lower_band")
