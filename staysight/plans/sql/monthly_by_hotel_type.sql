SELECT strftime(arrival_date, '%Y-%m') AS arrival_month,
       CASE WHEN starts_with(hotel, 'City Hotel') THEN 'City Hotel'
            WHEN starts_with(hotel, 'Resort Hotel') THEN 'Resort Hotel' ELSE 'Unknown' END AS hotel_type,
       count(*) AS booking_count, avg(is_canceled) AS cancellation_rate, avg(adr) AS avg_adr
FROM cleaned GROUP BY 1, 2
