SELECT customer_type, is_repeated_guest, market_segment, distribution_channel,
       count(*) AS booking_count, CAST(sum(is_canceled) AS BIGINT) AS cancellation_count,
       avg(is_canceled) AS cancellation_rate, avg(lead_time) AS avg_lead_time, avg(adr) AS avg_adr,
       avg(total_stays) AS avg_total_stays, avg(total_of_special_requests) AS avg_special_requests
FROM cleaned
WHERE customer_type IS NOT NULL AND is_repeated_guest IS NOT NULL AND market_segment IS NOT NULL
  AND distribution_channel IS NOT NULL
GROUP BY ALL
