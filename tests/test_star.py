"""The star schema refuses bookings that it could not keep."""

import datetime

import pytest

from staysight.plans.common import StarBuildError, build_star_frames, cleaned_bookings


def test_bookings_without_an_arrival_date_stop_the_build(spark, sf0001):
    cleaned = cleaned_bookings(spark, sf0001)
    undated = cleaned.limit(1).drop("arrival_date").selectExpr("*", "cast(null as date) as arrival_date")
    with pytest.raises(StarBuildError, match="1 cleaned rows"):
        build_star_frames(cleaned.unionByName(undated))
    star = build_star_frames(cleaned)
    assert star.view.count() == cleaned.count()
    assert star.days.where(star.days.arrival_date == datetime.date(2024, 2, 29)).count() <= 1
