SELECT metric, CAST(value AS DOUBLE) AS value FROM (
    SELECT 'booking_count' AS metric, CAST(count(*) AS DOUBLE) AS value FROM cleaned
    UNION ALL SELECT 'cancellation_count', CAST(sum(is_canceled) AS DOUBLE) FROM cleaned
    UNION ALL SELECT 'cancellation_rate', avg(is_canceled) FROM cleaned
    UNION ALL SELECT 'avg_adr', avg(adr) FROM cleaned
    UNION ALL SELECT 'avg_lead_time', avg(lead_time) FROM cleaned
    UNION ALL SELECT 'avg_total_stays', avg(total_stays) FROM cleaned
)
