"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(col: Column, places: int) -> Column:
    """Round to ``places`` decimals, halves away from zero (Spark's HALF_UP)."""
    return F.round(col.cast("double"), places)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den in doubles, NULL on a zero or missing divisor."""
    return F.try_divide(num.cast("double"), den.cast("double"))
