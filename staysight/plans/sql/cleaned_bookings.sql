-- Cleaned bookings: fill three ids, exact quartile fences on adr then on total
-- nights (taken after the price filter), keep the lowest row_id of exact
-- repeats, parse both dates.
WITH filled AS (
    SELECT row_id, hotel, is_canceled, lead_time, arrival_date_year, arrival_date_month,
           arrival_date_week_number, arrival_date_day_of_month, stays_in_weekend_nights,
           stays_in_week_nights, adults, COALESCE(children, 0) AS children, babies, meal, country,
           market_segment, distribution_channel, is_repeated_guest, previous_cancellations,
           previous_bookings_not_canceled, reserved_room_type, assigned_room_type, booking_changes,
           deposit_type, COALESCE(agent, 0) AS agent, COALESCE(company, 0) AS company,
           days_in_waiting_list, customer_type, adr, required_car_parking_spaces,
           total_of_special_requests, reservation_status, reservation_status_date, city
    FROM hotel_bookings
),
adr_q AS (
    SELECT quantile_cont(adr, 0.25) AS q1, quantile_cont(adr, 0.75) AS q3 FROM filled
),
adr_b AS (
    SELECT greatest(0, q1 - 1.5 * (q3 - q1)) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM adr_q
),
priced AS (
    SELECT f.*, CAST(f.stays_in_weekend_nights + f.stays_in_week_nights AS INTEGER) AS total_stays
    FROM filled f, adr_b b
    WHERE f.adr IS NOT NULL AND f.adr >= 0 AND f.adr BETWEEN b.lo AND b.hi
),
stay_q AS (
    SELECT quantile_cont(total_stays, 0.25) AS q1, quantile_cont(total_stays, 0.75) AS q3 FROM priced
),
stay_b AS (
    SELECT greatest(0, q1 - 1.5 * (q3 - q1)) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM stay_q
),
stayed AS (
    SELECT p.* FROM priced p, stay_b b WHERE p.total_stays BETWEEN b.lo AND b.hi
),
deduped AS (
    SELECT min(row_id) AS row_id, hotel, is_canceled, lead_time, arrival_date_year,
           arrival_date_month, arrival_date_week_number, arrival_date_day_of_month,
           stays_in_weekend_nights, stays_in_week_nights, adults, children, babies, meal, country,
           market_segment, distribution_channel, is_repeated_guest, previous_cancellations,
           previous_bookings_not_canceled, reserved_room_type, assigned_room_type, booking_changes,
           deposit_type, agent, company, days_in_waiting_list, customer_type, adr,
           required_car_parking_spaces, total_of_special_requests, reservation_status,
           reservation_status_date, city, total_stays
    FROM stayed
    GROUP BY ALL
)
SELECT row_id, hotel, is_canceled, lead_time, arrival_date_year, arrival_date_month,
       arrival_date_week_number, arrival_date_day_of_month, stays_in_weekend_nights,
       stays_in_week_nights, adults, children, babies, meal, country, market_segment,
       distribution_channel, is_repeated_guest, previous_cancellations,
       previous_bookings_not_canceled, reserved_room_type, assigned_room_type, booking_changes,
       deposit_type, agent, company, days_in_waiting_list, customer_type, adr,
       required_car_parking_spaces, total_of_special_requests, reservation_status,
       CASE WHEN regexp_full_match(reservation_status_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(reservation_status_date, '%Y-%m-%d') AS DATE) END
           AS reservation_status_date,
       city, total_stays,
       CAST(try(make_date(arrival_date_year,
            CASE arrival_date_month WHEN 'January' THEN 1 WHEN 'February' THEN 2
                 WHEN 'March' THEN 3 WHEN 'April' THEN 4 WHEN 'May' THEN 5 WHEN 'June' THEN 6
                 WHEN 'July' THEN 7 WHEN 'August' THEN 8 WHEN 'September' THEN 9
                 WHEN 'October' THEN 10 WHEN 'November' THEN 11 WHEN 'December' THEN 12 END,
            arrival_date_day_of_month)) AS DATE) AS arrival_date
FROM deduped
