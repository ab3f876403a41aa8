SELECT distribution_channel, count(*) AS booking_count, avg(is_canceled) AS cancellation_rate, avg(adr) AS avg_adr
FROM cleaned GROUP BY distribution_channel ORDER BY booking_count DESC, distribution_channel NULLS FIRST
