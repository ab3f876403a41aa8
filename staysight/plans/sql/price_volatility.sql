SELECT hotel, CAST(month(arrival_date) AS INTEGER) AS arrival_month_num,
       coalesce(CASE WHEN avg(adr) <> 0 THEN stddev_samp(adr) / avg(adr) END, 0.0)
           AS price_volatility_index
FROM cleaned GROUP BY 1, 2
