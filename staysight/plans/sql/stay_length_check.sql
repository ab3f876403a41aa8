SELECT CAST(count(*) FILTER (WHERE stays_in_weekend_nights + stays_in_week_nights <= 0) AS BIGINT) AS nonpositive_stays,
       CAST(max(stays_in_weekend_nights + stays_in_week_nights) AS INTEGER) AS max_total_stays
FROM hotel_bookings
