-- Per source column: type, missing count and ratio, distinct non-NULL values.
WITH b AS (SELECT * FROM hotel_bookings),
p AS (
    SELECT column_name, count(*) FILTER (WHERE v IS NULL) AS missing_count,
           count(DISTINCT v) AS unique_count, count(*) AS n
    FROM (SELECT * FROM (SELECT CAST(COLUMNS(* EXCLUDE (row_id, received_at)) AS VARCHAR) FROM b)
          UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))) u
    GROUP BY column_name
)
SELECT p.column_name,
       CASE WHEN t.data_type IN ('INTEGER', 'BIGINT') THEN 'int' WHEN t.data_type = 'DOUBLE' THEN 'double' ELSE 'string' END AS dtype,
       CAST(p.missing_count AS BIGINT) AS missing_count, p.missing_count / p.n AS missing_ratio,
       CAST(p.unique_count AS BIGINT) AS unique_count
FROM p JOIN (SELECT column_name, data_type FROM information_schema.columns WHERE table_name = 'hotel_bookings') t
  ON p.column_name = t.column_name
ORDER BY missing_count DESC, column_name
