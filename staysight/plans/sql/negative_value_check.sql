SELECT column_name, CAST(negative_count AS BIGINT) AS negative_count FROM (
    SELECT 'adr' AS column_name, count(*) FILTER (WHERE adr < 0) AS negative_count FROM hotel_bookings
    UNION ALL SELECT 'adults', count(*) FILTER (WHERE adults < 0) FROM hotel_bookings
    UNION ALL SELECT 'children', count(*) FILTER (WHERE children < 0) FROM hotel_bookings
    UNION ALL SELECT 'babies', count(*) FILTER (WHERE babies < 0) FROM hotel_bookings
    UNION ALL SELECT 'stays_in_weekend_nights', count(*) FILTER (WHERE stays_in_weekend_nights < 0) FROM hotel_bookings
    UNION ALL SELECT 'stays_in_week_nights', count(*) FILTER (WHERE stays_in_week_nights < 0) FROM hotel_bookings
)
