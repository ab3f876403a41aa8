import pytest
from staysight.plans.common import cleaned_bookings
from staysight.plans.oracle import reference_sql
from tests.helpers import assert_same, duck

REPORTS = ["booking_overview", "cancel_rate_by_hotel", "market_segment_share",
           "distribution_channel_share", "monthly_booking_trend", "quarterly_booking_trend",
           "cancellation_rate_time_trend", "room_type_distribution", "meal_distribution",
           "country_booking_behavior_top20", "lead_time_cancel_rate", "repeated_guest_behavior",
           "deposit_type_cancel_rate"]


def test_cleaned_matches_sql(spark, sf001):
    got = cleaned_bookings(spark, sf001)
    assert_same(got, duck(sf001, reference_sql("cleaned_bookings")))
