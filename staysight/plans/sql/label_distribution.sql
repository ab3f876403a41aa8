SELECT is_canceled, count(*) AS row_count, count(*) / (SELECT count(*) FROM hotel_bookings) AS ratio
FROM hotel_bookings GROUP BY is_canceled
