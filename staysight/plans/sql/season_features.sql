WITH m AS (
    SELECT CAST(month(arrival_date) AS INTEGER) AS arrival_month_num, count(*) AS month_booking_count
    FROM cleaned WHERE arrival_date IS NOT NULL GROUP BY 1
),
q AS (SELECT quantile_cont(month_booking_count, 0.25) AS p25,
             quantile_cont(month_booking_count, 0.75) AS p75 FROM m),
s AS (
    SELECT arrival_month_num, month_booking_count,
           CASE WHEN month_booking_count >= p75 THEN 'peak'
                WHEN month_booking_count <= p25 THEN 'low' ELSE 'regular' END AS season_type
    FROM m, q
)
SELECT arrival_month_num, CAST(month_booking_count AS BIGINT) AS month_booking_count, season_type,
       CAST(season_type = 'peak' AS INTEGER) AS is_peak_season,
       CAST(season_type = 'low' AS INTEGER) AS is_low_season
FROM s
