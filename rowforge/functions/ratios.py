"""Ratios of counts rounded half up, computed exactly in integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_ratio(numerator, denominator, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded to ``scale`` places with halves rounded up; NULL when the
    denominator is 0 or NULL.

    For non-negative integer counts, ``floor((2 * 10^s * n + d) / (2 * d)) / 10^s`` is exact half-up
    rounding, with no binary floating-point surprises (29 of 200 gives 0.15).
    """
    n = _col(numerator).cast("long")
    d = _col(denominator).cast("long")
    factor = 10 ** scale
    scaled = F.floor((n * (2 * factor) + d) / (d * 2))
    return F.when(d > 0, scaled.cast("double") / factor)
