"""Column expressions shared by the operators."""

from tracksight.functions.naming import (
    bucket_column, diff_name, lag_name, moving_average_name, panel_average_name,
    recency_name,
)
from tracksight.functions.time import (
    bucket_label, epoch_seconds_of, floor_seconds, floor_days_between, month_ordinal,
)
from tracksight.functions.nulls import nan_to_null

__all__ = [
    "bucket_column", "diff_name", "lag_name", "moving_average_name", "panel_average_name",
    "recency_name", "bucket_label", "epoch_seconds_of", "floor_seconds",
    "floor_days_between", "month_ordinal", "nan_to_null",
]
