"""Inputs shared by the query functions: cleaned bookings and the star schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from staysight.operators import cleaning, star
from staysight.session import stage
from staysight.sources.tables import read_bookings


def cleaned_bookings(spark: SparkSession, data_dir: str, materialize: bool = True) -> DataFrame:
    """Cleaned bookings of a data folder, checkpointed once for reuse."""
    cleaned = cleaning.clean_bookings(read_bookings(spark, data_dir))
    return stage(cleaned) if materialize else cleaned


@dataclass
class Star:
    hotels: DataFrame
    customers: DataFrame
    days: DataFrame
    fact: DataFrame
    cleaned: DataFrame

    @property
    def view(self) -> DataFrame:
        return star.analysis_view(self.fact, self.hotels, self.customers, self.days)


class StarBuildError(RuntimeError):
    """The star schema cannot be built from these bookings, or failed an integrity check."""


def build_star_frames(cleaned: DataFrame, materialize: bool = True) -> Star:
    """Dimensions and fact of cleaned bookings; the small dimensions are staged first.

    Fails if a booking has no arrival date, since the fact could not keep it.
    """
    undated = cleaned.where("arrival_date is null").count()
    if undated:
        raise StarBuildError(f"{undated} cleaned rows have no arrival_date")
    hotels = star.dim_hotel(cleaned)
    customers = star.dim_customer(cleaned)
    days = star.dim_date(cleaned)
    if materialize:
        hotels, customers, days = stage(hotels), stage(customers), stage(days)
    fact = star.fact_bookings(cleaned, hotels, customers, days)
    if materialize:
        fact = stage(fact)
    return Star(hotels, customers, days, fact, cleaned)


def check_star(s: Star) -> None:
    """Raise unless every key of the star is unique, present and matched."""
    checks = star.integrity_checks(s.cleaned, s.hotels, s.customers, s.days, s.fact)
    bad = [(r["check"], r["violations"]) for r in checks.where("violations > 0").collect()]
    if bad:
        raise StarBuildError(f"star integrity violations: {bad}")


def star_of(spark: SparkSession, data_dir: str) -> Star:
    return build_star_frames(cleaned_bookings(spark, data_dir))
