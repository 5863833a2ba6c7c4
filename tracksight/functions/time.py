"""Time expressions: epoch seconds, bucket labels, calendar arithmetic."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of a fractional epoch-second value, as a bigint."""
    return F.floor(_col(ts)).cast("bigint")


def epoch_seconds_of(ts: Column | str) -> Column:
    """Epoch seconds of a ``timestamp_ntz`` read as UTC wall time."""
    return F.timestamp_diff("SECOND", F.expr(_EPOCH_NTZ), _col(ts))


def bucket_label(t: Column | str, anchor: Column | int, width: int) -> Column:
    """Midpoint label of the half-open bucket ``[t0 + k*w, t0 + (k+1)*w)`` holding ``t``.

    ``t0 + floor((t - t0) / w) * w + ceil(w / 2)``.  ``pmod`` keeps the floor
    correct for seconds before the anchor too, so an explicit origin may lie
    after some events.
    """
    if width <= 0:
        raise ValueError(f"bucket width must be positive, got {width}")
    t = _col(t)
    t0 = anchor if isinstance(anchor, Column) else F.lit(int(anchor))
    half_up = (width + 1) // 2
    return (t - F.pmod(t - t0, F.lit(width)) + F.lit(half_up)).cast("bigint")


def month_ordinal(d: Column | str) -> Column:
    """``year * 12 + month``: consecutive months have consecutive ordinals."""
    d = _col(d)
    return F.year(d) * 12 + F.month(d)


def floor_days_between(earlier: Column | str, later: Column | str) -> Column:
    """Whole days from ``earlier`` to ``later``: the exact elapsed time, floored.

    Negative when ``earlier`` lies after ``later``.  Computed on microseconds
    with an integer floor division, so a time of day is honoured (unlike
    ``datediff``, which only looks at calendar dates).
    """
    micros = F.timestamp_diff("MICROSECOND", _col(earlier), _col(later))
    day = F.lit(_MICROS_PER_DAY)
    return ((micros - F.pmod(micros, day)) / day).cast("bigint")
