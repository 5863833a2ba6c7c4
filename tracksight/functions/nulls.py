"""Missing-value handling."""

from pyspark.sql import Column, functions as F


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL; Spark treats NaN as a value that is larger than any number."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)
