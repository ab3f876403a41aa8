WITH s AS (
    SELECT c.*, p.dataset_split FROM cleaned c JOIN ({split}) p USING (row_id)
),
t AS (SELECT * FROM s WHERE dataset_split = 'train'),
g AS (SELECT avg(is_canceled) AS g FROM t),
long AS (
    SELECT 'country' AS column_name, country AS value, is_canceled FROM t
    UNION ALL SELECT 'agent', CAST(agent AS VARCHAR), is_canceled FROM t
    UNION ALL SELECT 'hotel', hotel, is_canceled FROM t
)
SELECT column_name, value, count(*) AS train_count,
       (sum(is_canceled) + 20 * max(g.g)) / (count(*) + 20) AS encoded
FROM long, g GROUP BY column_name, value
