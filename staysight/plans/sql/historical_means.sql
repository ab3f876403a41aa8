-- Earlier-row mean adr per key, with the plain window form; the global mean fills gaps.
WITH keyed AS (
    SELECT *, concat_ws('|', coalesce(customer_type, 'nan'), coalesce(market_segment, 'nan'),
                        coalesce(distribution_channel, 'nan'),
                        coalesce(CAST(is_repeated_guest AS VARCHAR), 'nan')) AS customer_group_key
    FROM cleaned
),
g AS (SELECT avg(adr) AS m FROM cleaned),
w AS (
    SELECT row_id, hotel, city,
        avg(adr) OVER (PARTITION BY hotel ORDER BY arrival_date NULLS LAST, reservation_status_date NULLS LAST, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS h,
        avg(adr) OVER (PARTITION BY city ORDER BY arrival_date NULLS LAST, reservation_status_date NULLS LAST, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS c,
        avg(adr) OVER (PARTITION BY customer_group_key ORDER BY arrival_date NULLS LAST, reservation_status_date NULLS LAST, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS k
    FROM keyed
)
SELECT row_id,
       CASE WHEN hotel IS NULL OR h IS NULL THEN g.m ELSE h END AS hotel_hist_avg_adr,
       CASE WHEN city IS NULL OR c IS NULL THEN g.m ELSE c END AS city_hist_avg_adr,
       coalesce(k, g.m) AS customer_group_hist_avg_adr
FROM w, g
