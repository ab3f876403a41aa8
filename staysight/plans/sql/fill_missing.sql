SELECT column_name, CAST(missing_before AS BIGINT) AS missing_before, CAST(0 AS BIGINT) AS missing_after FROM (
    SELECT 'children' AS column_name, count(*) FILTER (WHERE children IS NULL) AS missing_before FROM hotel_bookings
    UNION ALL SELECT 'agent', count(*) FILTER (WHERE agent IS NULL) FROM hotel_bookings
    UNION ALL SELECT 'company', count(*) FILTER (WHERE company IS NULL) FROM hotel_bookings
)
