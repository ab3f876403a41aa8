"""Business labels and buckets as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hotel_type(hotel: Column) -> Column:
    """City Hotel / Resort Hotel by case-sensitive prefix, else Unknown (NULL too)."""
    return (F.when(hotel.startswith("City Hotel"), F.lit("City Hotel"))
            .when(hotel.startswith("Resort Hotel"), F.lit("Resort Hotel"))
            .otherwise(F.lit("Unknown")))


def report_lead_time_group(lead: Column) -> Column:
    """Report banding: negatives fall in 0-7, NULL in 181+."""
    return (F.when(lead <= 7, "0-7").when(lead <= 30, "8-30").when(lead <= 90, "31-90")
            .when(lead <= 180, "91-180").otherwise("181+"))


def feature_lead_time_group(lead: Column) -> Column:
    """Feature banding: right-closed bins from 0; negative or NULL gives NULL."""
    return (F.when(lead < 0, F.lit(None).cast("string"))
            .when(lead <= 7, "0-7").when(lead <= 30, "8-30").when(lead <= 90, "31-90")
            .when(lead <= 180, "91-180").when(lead > 180, "181+"))


def special_request_group(requests: Column) -> Column:
    """The request count as text, 5+ from five up."""
    return F.when(requests >= 5, F.lit("5+")).otherwise(requests.cast("string"))


def guest_type(flag: Column) -> Column:
    """repeated_guest for flag 1, else new_guest."""
    return F.when(flag == 1, F.lit("repeated_guest")).otherwise(F.lit("new_guest"))


def deposit_risk(deposit: Column) -> Column:
    """Deposit component of the risk score: Non Refund 0.8, Refundable 0.5, else 0.3."""
    return (F.when(deposit == "Non Refund", F.lit(0.8))
            .when(deposit == "Refundable", F.lit(0.5)).otherwise(F.lit(0.3)))


def text_or_nan(col: Column) -> Column:
    """Value as text, with a missing value written ``nan``."""
    return F.coalesce(col.cast("string"), F.lit("nan"))


def customer_group_key(customer_type: Column, segment: Column, channel: Column,
                       repeated: Column) -> Column:
    """Cohort key: the four cohort columns as text joined by ``|``."""
    return F.concat_ws("|", text_or_nan(customer_type), text_or_nan(segment),
                       text_or_nan(channel), text_or_nan(repeated))


# Runs of characters other than ASCII letters, digits, underscore and CJK ideographs.
_NAME_JUNK = r"[^0-9a-zA-Z_一-鿿]+"


def sanitized_name(name: Column) -> Column:
    """Replace each run of other characters with ``_`` and trim edge underscores."""
    return F.btrim(F.regexp_replace(name, _NAME_JUNK, "_"), F.lit("_"))
