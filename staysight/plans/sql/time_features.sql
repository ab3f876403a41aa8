SELECT row_id, CAST(month(arrival_date) AS INTEGER) AS arrival_month_num,
       strftime(arrival_date, '%Y-%m') AS arrival_month, CAST(quarter(arrival_date) AS INTEGER) AS arrival_quarter,
       CAST(year(arrival_date) AS VARCHAR) || 'Q' || CAST(quarter(arrival_date) AS VARCHAR) AS arrival_quarter_label,
       CAST(isodow(arrival_date) - 1 AS INTEGER) AS arrival_day_of_week,
       CAST(isodow(arrival_date) >= 6 AS INTEGER) AS is_weekend,
       CAST(isodow(arrival_date) >= 6 AS INTEGER) AS is_holiday_proxy,
       CASE WHEN isodow(arrival_date) >= 6 THEN 'weekend' WHEN isodow(arrival_date) < 6 THEN 'weekday' END AS holiday_proxy,
       CAST(isodow(arrival_date) IN (1, 5) AS INTEGER) AS is_near_holiday_proxy
FROM cleaned
