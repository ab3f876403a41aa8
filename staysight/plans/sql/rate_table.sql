WITH f AS (
    SELECT *, CASE WHEN lead_time < 0 THEN NULL WHEN lead_time <= 7 THEN '0-7' WHEN lead_time <= 30 THEN '8-30'
                   WHEN lead_time <= 90 THEN '31-90' WHEN lead_time <= 180 THEN '91-180'
                   WHEN lead_time > 180 THEN '181+' END AS lead_time_group,
              CASE WHEN total_of_special_requests >= 5 THEN '5+' ELSE CAST(total_of_special_requests AS VARCHAR) END AS special_request_group,
              CASE WHEN is_repeated_guest = 1 THEN 'repeated_guest' ELSE 'new_guest' END AS guest_type
    FROM cleaned
),
long AS (
    SELECT 'distribution_channel' AS attribute, distribution_channel AS value, is_canceled, adr FROM f
    UNION ALL SELECT 'customer_type', customer_type, is_canceled, adr FROM f
    UNION ALL SELECT 'lead_time_group', lead_time_group, is_canceled, adr FROM f
    UNION ALL SELECT 'special_request_group', special_request_group, is_canceled, adr FROM f
    UNION ALL SELECT 'deposit_type', deposit_type, is_canceled, adr FROM f
    UNION ALL SELECT 'market_segment', market_segment, is_canceled, adr FROM f
    UNION ALL SELECT 'guest_type', guest_type, is_canceled, adr FROM f
)
SELECT attribute, value, count(*) AS booking_count, CAST(sum(is_canceled) AS BIGINT) AS cancellation_count,
       avg(is_canceled) AS cancellation_rate, avg(adr) AS avg_adr
FROM long GROUP BY attribute, value
