"""Names of generated columns.

Generated names are part of the API: downstream feature lists and reports
refer to them, so every operator builds them through these helpers.
"""


def bucket_column(width: int) -> str:
    """Name of the bucket label column for a width in seconds."""
    return f"interval_window_{width}_sec"


def lag_name(feature: str, k: int) -> str:
    return f"{feature}_lag_{k}"


def diff_name(feature: str, k: int) -> str:
    return f"diff_{feature}_lag_{k}"


def moving_average_name(feature: str, length: int) -> str:
    """Trailing average of an event-series feature over ``length`` rows."""
    return f"pred_moving_ave_{feature}_{length}"


def panel_average_name(feature: str) -> str:
    """Average of a panel feature over the current row and all its lags."""
    return f"pred_moving_ave_{feature}"


def recency_name(snapshot: str, column: str) -> str:
    return f"{snapshot}_diff_{column}"
