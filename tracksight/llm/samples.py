"""Bounded samples of labelled documents for fitting classifiers on Spark's driver."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_texts(documents: DataFrame, labels: DataFrame, per_label: int,
                   id_col: str = "doc_id", text_col: str = "text") -> pa.Table:
    """Whole texts and labels of at most ``per_label`` documents of each label.

    ``labels`` has the id and a column ``label``.  The documents with the
    lowest hash of their id are taken, so the same tables give the same
    sample.  Counts by leading bits of the hash say how far to look, so only
    about ``per_label`` rows of a label are ranked, however many it has.  The
    broadcast tables have at most ``per_label`` rows for each label.
    """
    place = F.xxhash64(F.col(id_col))
    labelled = labels.where(F.col("label").isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("_id"), "label", place.alias("_hash"), F.shiftright(place, 48).alias("_slot"))
    lower = Window.partitionBy("label").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = (labelled.groupBy("label", "_slot").agg(F.count("*").alias("_rows"))
             .withColumn("_before", F.coalesce(F.sum("_rows").over(lower), F.lit(0)))
             .where(F.col("_before") < per_label).select("label", "_slot"))
    order = Window.partitionBy("label").orderBy("_hash", "_id")
    chosen = (labelled.join(F.broadcast(slots), ["label", "_slot"]).withColumn("_rank", F.row_number().over(order))
              .where(F.col("_rank") <= per_label).select("_id", "label"))
    return (documents.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
            .join(F.broadcast(chosen), "_id").select("_id", "text", "label").toArrow().sort_by("_id"))
