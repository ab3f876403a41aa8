"""Pace, revenue and cohort reports against a plain count over every booking."""

import datetime as dt
from collections import defaultdict

import pytest

from staysight.operators import revenue
from staysight.plans.common import cleaned_bookings


@pytest.fixture(scope="module")
def cleaned(spark, sf0001):
    return cleaned_bookings(spark, sf0001)


@pytest.fixture(scope="module")
def bookings(cleaned):
    return cleaned.collect()


def _by_key(df, keys):
    rows = df.collect()
    found = {tuple(r)[:keys]: tuple(r)[keys:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_pickup_counts_each_day(cleaned, bookings):
    got = _by_key(revenue.hotel_month_pickup(cleaned), 3)
    months = defaultdict(list)
    for b in bookings:
        if b.arrival_date:
            months[b.hotel, b.arrival_date.strftime("%Y-%m")].append(b)

    def on_books(b, day):
        left = (b.reservation_status_date or b.arrival_date) if b.is_canceled == 1 else dt.date.max
        return b.lead_time >= day and left > b.arrival_date - dt.timedelta(day)

    want = {}
    for key, group in months.items():
        held = {d: [b for b in group if on_books(b, d)] for d in range(max(b.lead_time for b in group) + 2)}
        for day in list(held)[:-1]:
            want[*key, day] = (sum(b.lead_time >= day for b in group), len(held[day]),
                               sum(b.total_stays for b in held[day]), len(held[day]) - len(held[day + 1]))
    assert got == want


def test_nights_hold_every_stay(cleaned, bookings):
    got = _by_key(revenue.hotel_night_revenue(cleaned), 2)
    want = defaultdict(lambda: [0, 0, 0, 0.0])
    for b in bookings:
        if b.is_canceled == 0 and b.arrival_date:
            for night in range(int(b.total_stays)):
                row = want[b.hotel, b.arrival_date + dt.timedelta(night)]
                row[0] += 1
                row[1] += night == 0
                row[2] += b.adults + b.children + b.babies
                row[3] += b.adr
    assert got.keys() == want.keys()
    for key, (rooms, arrivals, guests, total) in want.items():
        assert got[key] == (rooms, arrivals, guests, pytest.approx(total), pytest.approx(total / rooms))


def test_cancelled_revenue_at_three_levels(cleaned, bookings):
    got = _by_key(revenue.cancelled_revenue(cleaned), 3)
    want = defaultdict(lambda: [0, 0.0, 0.0])
    for b in bookings:
        amount = b.adr * max(b.total_stays, 1)
        month = b.arrival_date and b.arrival_date.strftime("%Y-%m")
        for key in [("month", b.hotel, month), ("hotel", b.hotel, None), ("total", None, None)]:
            row = want[key]
            row[0] += 1
            row[1] += amount
            row[2] += amount * b.is_canceled
    assert got.keys() == want.keys()
    for key, (count, booked, lost) in want.items():
        assert got[key] == (count, pytest.approx(booked), pytest.approx(lost), pytest.approx(lost / booked) if booked else None)


def test_cohort_drift_compares_neighbouring_months(cleaned, bookings):
    got = _by_key(revenue.cohort_drift(cleaned), 2)
    sizes = defaultdict(lambda: defaultdict(list))
    for b in bookings:
        if b.arrival_date:
            cohort = (b.customer_type, b.market_segment, b.distribution_channel, b.is_repeated_guest)
            sizes[cohort][12 * b.arrival_date.year + b.arrival_date.month - 1].append(b.is_canceled)
    want = []
    for months in sizes.values():
        for month, labels in months.items():
            rate, before = sum(labels) / len(labels), months.get(month - 1)
            previous = sum(before) / len(before) if before else None
            want.append((f"{month // 12}-{month % 12 + 1:02d}", len(labels), rate, previous,
                         None if previous is None else rate - previous))
    order = lambda row: tuple((v is not None, v or 0) for v in row)
    have = sorted([(k[1], *v) for k, v in got.items()], key=order)
    assert len(have) == len(want)
    for a, b in zip(have, sorted(want, key=order)):
        assert a == tuple(pytest.approx(v) if isinstance(v, float) else v for v in b)
