"""Column sets of the booking data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The 33 booking columns of a raw line, in file order (the 32 required ones plus city).
SOURCE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("hotel", T.StringType()),
    ("is_canceled", T.IntegerType()),
    ("lead_time", T.IntegerType()),
    ("arrival_date_year", T.IntegerType()),
    ("arrival_date_month", T.StringType()),
    ("arrival_date_week_number", T.IntegerType()),
    ("arrival_date_day_of_month", T.IntegerType()),
    ("stays_in_weekend_nights", T.IntegerType()),
    ("stays_in_week_nights", T.IntegerType()),
    ("adults", T.IntegerType()),
    ("children", T.IntegerType()),
    ("babies", T.IntegerType()),
    ("meal", T.StringType()),
    ("country", T.StringType()),
    ("market_segment", T.StringType()),
    ("distribution_channel", T.StringType()),
    ("is_repeated_guest", T.IntegerType()),
    ("previous_cancellations", T.IntegerType()),
    ("previous_bookings_not_canceled", T.IntegerType()),
    ("reserved_room_type", T.StringType()),
    ("assigned_room_type", T.StringType()),
    ("booking_changes", T.IntegerType()),
    ("deposit_type", T.StringType()),
    ("agent", T.IntegerType()),
    ("company", T.IntegerType()),
    ("days_in_waiting_list", T.IntegerType()),
    ("customer_type", T.StringType()),
    ("adr", T.DoubleType()),
    ("required_car_parking_spaces", T.IntegerType()),
    ("total_of_special_requests", T.IntegerType()),
    ("reservation_status", T.StringType()),
    ("reservation_status_date", T.StringType()),
    ("city", T.StringType()),
]

SOURCE_NAMES: list[str] = [name for name, _ in SOURCE_COLUMNS]

# The required columns: every source column except the optional city.
EXPECTED_NAMES: list[str] = [name for name in SOURCE_NAMES if name != "city"]

ID_COLUMN = "row_id"

LABEL = "is_canceled"

# Outcome columns that reveal the label.
LEAKAGE_COLUMNS = ["reservation_status", "reservation_status_date"]

# Columns filled with 0 when missing.
FILL_ZERO_COLUMNS = ["children", "agent", "company"]

# Columns whose negative values are data errors.
NON_NEGATIVE_COLUMNS = ["adr", "adults", "children", "babies",
                        "stays_in_weekend_nights", "stays_in_week_nights"]

# Cleaned table: row id, source columns (status date parsed), then derived columns.
CLEANED_EXTRA = ["total_stays", "arrival_date"]

# The customer cohort, as the summary table groups it and as the dimension keys it.
COHORT_SUMMARY_KEYS = ["customer_type", "is_repeated_guest", "market_segment", "distribution_channel"]
COHORT_DIM_KEYS = ["customer_type", "market_segment", "distribution_channel", "is_repeated_guest"]
HOTEL_DIM_KEYS = ["hotel", "city"]

# Source columns moved out of the fact table into a dimension.
DIMENSION_COLUMNS = ["hotel", "city", "customer_type", "market_segment", "distribution_channel",
                     "is_repeated_guest", "arrival_date", "arrival_date_year",
                     "arrival_date_month", "arrival_date_week_number",
                     "arrival_date_day_of_month"]

# Fact columns after the four keys.
FACT_MEASURES = ["is_canceled", "lead_time", "stays_in_weekend_nights", "stays_in_week_nights",
                 "total_stays", "adults", "children", "babies", "meal", "country",
                 "previous_cancellations", "previous_bookings_not_canceled", "reserved_room_type",
                 "assigned_room_type", "booking_changes", "deposit_type", "agent", "company",
                 "days_in_waiting_list", "adr", "required_car_parking_spaces",
                 "total_of_special_requests", "reservation_status", "reservation_status_date"]

# Model inputs: numeric columns scaled, columns target-encoded, columns one-hot encoded.
SCALED_INPUTS = ["lead_time", "arrival_date_year", "arrival_date_week_number",
                 "arrival_date_day_of_month", "stays_in_weekend_nights", "stays_in_week_nights",
                 "adults", "children", "babies", "is_repeated_guest", "previous_cancellations",
                 "previous_bookings_not_canceled", "booking_changes", "company",
                 "days_in_waiting_list", "adr", "required_car_parking_spaces",
                 "total_of_special_requests", "total_stays"]
TARGET_ENCODED_INPUTS = ["country", "agent", "hotel"]
ONE_HOT_INPUTS = ["meal", "arrival_date_month", "market_segment", "distribution_channel",
                  "reserved_room_type", "assigned_room_type", "deposit_type", "customer_type",
                  "city"]

SPLITS = ["train", "validation", "test"]

SOURCE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SOURCE_COLUMNS])
