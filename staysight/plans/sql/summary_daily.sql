SELECT arrival_date, count(*) AS booking_count, CAST(sum(is_canceled) AS BIGINT) AS cancellation_count,
       avg(is_canceled) AS cancellation_rate, avg(adr) AS avg_adr, avg(lead_time) AS avg_lead_time,
       avg(total_stays) AS avg_total_stays
FROM cleaned WHERE arrival_date IS NOT NULL GROUP BY arrival_date ORDER BY arrival_date
