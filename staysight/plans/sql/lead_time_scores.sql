-- Percentile scores of lead time from average ranks.
WITH n AS (SELECT count(lead_time) AS n FROM cleaned),
v AS (
    SELECT lead_time, count(*) AS ties FROM cleaned WHERE lead_time IS NOT NULL GROUP BY lead_time
),
r AS (
    SELECT lead_time, (coalesce(sum(ties) OVER (ORDER BY lead_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + (ties + 1) / 2.0) / n.n AS p, n.n AS n
    FROM v, n
)
SELECT c.row_id,
       CAST(least(greatest(ceil(r.p * 5), 1), 5) AS INTEGER) AS lead_time_score,
       CAST(least(greatest(ceil(((1 - r.p) + 1.0 / r.n) * 5), 1), 5) AS INTEGER) AS lead_time_score_inverted
FROM cleaned c LEFT JOIN r ON c.lead_time = r.lead_time
