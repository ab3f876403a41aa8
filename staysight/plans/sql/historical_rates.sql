-- Earlier-row count and cancellation rate per key, with the plain window form.
WITH keyed AS (
    SELECT *, concat_ws('|', coalesce(customer_type, 'nan'), coalesce(market_segment, 'nan'),
                        coalesce(distribution_channel, 'nan'),
                        coalesce(CAST(is_repeated_guest AS VARCHAR), 'nan')) AS customer_group_key
    FROM cleaned
),
w AS (
    SELECT row_id,
        count(*) OVER (PARTITION BY customer_group_key ORDER BY arrival_date NULLS LAST, reservation_status_date NULLS LAST, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cg_n,
        sum(is_canceled) OVER (PARTITION BY customer_group_key ORDER BY arrival_date NULLS LAST, reservation_status_date NULLS LAST, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cg_c,
        count(*) OVER (PARTITION BY country ORDER BY arrival_date NULLS LAST, reservation_status_date NULLS LAST, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS co_n,
        sum(is_canceled) OVER (PARTITION BY country ORDER BY arrival_date NULLS LAST, reservation_status_date NULLS LAST, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS co_c,
        count(*) OVER (PARTITION BY agent ORDER BY arrival_date NULLS LAST, reservation_status_date NULLS LAST, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ag_n,
        sum(is_canceled) OVER (PARTITION BY agent ORDER BY arrival_date NULLS LAST, reservation_status_date NULLS LAST, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ag_c,
        count(*) OVER (PARTITION BY hotel ORDER BY arrival_date NULLS LAST, reservation_status_date NULLS LAST, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ho_n,
        sum(is_canceled) OVER (PARTITION BY hotel ORDER BY arrival_date NULLS LAST, reservation_status_date NULLS LAST, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ho_c,
        country IS NULL AS null_country, agent IS NULL AS null_agent, hotel IS NULL AS null_hotel
    FROM keyed
)
SELECT row_id,
       CAST(cg_n AS BIGINT) AS customer_group_hist_booking_count,
       CASE WHEN cg_n > 0 THEN cg_c / cg_n ELSE 0.0 END AS customer_group_hist_cancel_rate,
       CAST(CASE WHEN null_country THEN 0 ELSE co_n END AS BIGINT) AS country_hist_booking_count,
       CASE WHEN null_country OR co_n = 0 THEN 0.0 ELSE co_c / co_n END AS country_hist_cancel_rate,
       CAST(CASE WHEN null_agent THEN 0 ELSE ag_n END AS BIGINT) AS agent_hist_booking_count,
       CASE WHEN null_agent OR ag_n = 0 THEN 0.0 ELSE ag_c / ag_n END AS agent_hist_cancel_rate,
       CAST(CASE WHEN null_hotel THEN 0 ELSE ho_n END AS BIGINT) AS hotel_hist_booking_count,
       CASE WHEN null_hotel OR ho_n = 0 THEN 0.0 ELSE ho_c / ho_n END AS hotel_hist_cancel_rate
FROM w
