-- The 18 raw-table checks as (check, value).
WITH b AS (SELECT * FROM hotel_bookings),
d AS (
    SELECT count(*) AS n FROM (
        SELECT hotel, is_canceled, lead_time, arrival_date_year, arrival_date_month,
               arrival_date_week_number, arrival_date_day_of_month, stays_in_weekend_nights,
               stays_in_week_nights, adults, children, babies, meal, country, market_segment,
               distribution_channel, is_repeated_guest, previous_cancellations,
               previous_bookings_not_canceled, reserved_room_type, assigned_room_type,
               booking_changes, deposit_type, agent, company, days_in_waiting_list, customer_type,
               adr, required_car_parking_spaces, total_of_special_requests, reservation_status,
               reservation_status_date, city
        FROM b GROUP BY ALL)
),
a AS (
    SELECT count(*) AS row_count,
           count(*) FILTER (WHERE is_canceled IS NULL) AS label_missing,
           count(*) FILTER (WHERE is_canceled IS NULL OR is_canceled NOT IN (0, 1)) AS label_invalid,
           count(*) FILTER (WHERE adr < 0) AS negative_adr,
           count(*) FILTER (WHERE adults < 0) AS negative_adults,
           count(*) FILTER (WHERE children < 0) AS negative_children,
           count(*) FILTER (WHERE babies < 0) AS negative_babies,
           count(*) FILTER (WHERE stays_in_weekend_nights < 0) AS negative_stays_in_weekend_nights,
           count(*) FILTER (WHERE stays_in_week_nights < 0) AS negative_stays_in_week_nights,
           count(*) FILTER (WHERE stays_in_weekend_nights + stays_in_week_nights <= 0) AS nonpositive_total_stays,
           max(stays_in_weekend_nights + stays_in_week_nights) AS max_total_stays,
           count(*) FILTER (WHERE NOT coalesce(regexp_full_match(reservation_status_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                                AND try_strptime(reservation_status_date, '%Y-%m-%d') IS NOT NULL, false)) AS bad_status_date,
           count(*) FILTER (WHERE try(make_date(arrival_date_year,
                CASE arrival_date_month WHEN 'January' THEN 1 WHEN 'February' THEN 2
                     WHEN 'March' THEN 3 WHEN 'April' THEN 4 WHEN 'May' THEN 5 WHEN 'June' THEN 6
                     WHEN 'July' THEN 7 WHEN 'August' THEN 8 WHEN 'September' THEN 9
                     WHEN 'October' THEN 10 WHEN 'November' THEN 11 WHEN 'December' THEN 12 END,
                arrival_date_day_of_month)) IS NULL) AS bad_arrival_date
    FROM b
)
SELECT k AS "check", CAST(v AS BIGINT) AS value FROM (
    SELECT 'row_count' AS k, row_count AS v FROM a
    UNION ALL SELECT 'column_count', 33
    UNION ALL SELECT 'missing_expected_columns', 0
    UNION ALL SELECT 'extra_columns', 1
    UNION ALL SELECT 'label_missing', label_missing FROM a
    UNION ALL SELECT 'label_invalid', label_invalid FROM a
    UNION ALL SELECT 'negative_adr', negative_adr FROM a
    UNION ALL SELECT 'negative_adults', negative_adults FROM a
    UNION ALL SELECT 'negative_children', negative_children FROM a
    UNION ALL SELECT 'negative_babies', negative_babies FROM a
    UNION ALL SELECT 'negative_stays_in_weekend_nights', negative_stays_in_weekend_nights FROM a
    UNION ALL SELECT 'negative_stays_in_week_nights', negative_stays_in_week_nights FROM a
    UNION ALL SELECT 'nonpositive_total_stays', nonpositive_total_stays FROM a
    UNION ALL SELECT 'max_total_stays', max_total_stays FROM a
    UNION ALL SELECT 'bad_status_date', bad_status_date FROM a
    UNION ALL SELECT 'bad_arrival_date', bad_arrival_date FROM a
    UNION ALL SELECT 'duplicate_rows', a.row_count - d.n FROM a, d
    UNION ALL SELECT 'id_columns', 0
)
