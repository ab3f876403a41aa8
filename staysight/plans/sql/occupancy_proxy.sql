SELECT hotel, arrival_date, count(*) AS hotel_daily_booking_count,
       count(*) / max(count(*)) OVER (PARTITION BY hotel) AS estimated_occupancy_proxy
FROM cleaned GROUP BY hotel, arrival_date
