SELECT column_name, CAST(distinct_count AS BIGINT) AS distinct_count FROM (
    SELECT column_name, count(DISTINCT coalesce(v, '<null>')) + 0 AS distinct_count
    FROM (SELECT * FROM (SELECT hotel, arrival_date_month, meal, country, market_segment, distribution_channel,
                                reserved_room_type, assigned_room_type, deposit_type, customer_type,
                                reservation_status, city FROM cleaned)
          UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*))))
    GROUP BY column_name
)
ORDER BY distinct_count DESC, column_name
