"""The shared booking measures used by every summary and report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staysight.functions.numeric import round_half_away


def booking_count() -> Column:
    return F.count(F.lit(1)).alias("booking_count")


def cancellation_count() -> Column:
    return F.sum("is_canceled").cast("long").alias("cancellation_count")


def cancellation_rate(places: int | None = None) -> Column:
    c = F.avg(F.col("is_canceled").cast("double"))
    return (round_half_away(c, places) if places is not None else c).alias("cancellation_rate")


def mean_of(col: str, name: str, places: int | None = None) -> Column:
    c = F.avg(F.col(col).cast("double"))
    return (round_half_away(c, places) if places is not None else c).alias(name)


def rounded_core(extra: dict[str, str] | None = None) -> list[Column]:
    """n, c, r (4 places), adr (2 places) and other means to 2 places, for reports."""
    out = [booking_count(), cancellation_count(), cancellation_rate(4), mean_of("adr", "avg_adr", 2)]
    for name, col in (extra or {}).items():
        out.append(mean_of(col, name, 2))
    return out


def plain_core(extra: dict[str, str] | None = None) -> list[Column]:
    """Unrounded n, c, r and means, for stored summaries."""
    out = [booking_count(), cancellation_count(), cancellation_rate()]
    for name, col in (extra or {}).items():
        out.append(mean_of(col, name))
    return out
