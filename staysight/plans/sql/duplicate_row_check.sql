SELECT CAST((SELECT count(*) FROM hotel_bookings) - count(*) AS BIGINT) AS duplicate_rows
FROM (SELECT DISTINCT * EXCLUDE (row_id, received_at) FROM hotel_bookings)
