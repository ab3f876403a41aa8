-- Seeded md5 order within each label, cut at largest-remainder quotas of the 70/20/10 sizes.
WITH n AS (SELECT count(*) AS n FROM cleaned),
sizes AS (
    SELECT n, CAST(ceil(0.3 * n) AS BIGINT) AS held,
           CAST(ceil(CAST(ceil(0.3 * n) AS BIGINT) / 3.0) AS BIGINT) AS test FROM n
),
labels AS (SELECT is_canceled, count(*) AS c FROM cleaned GROUP BY is_canceled),
q AS (
    SELECT l.is_canceled, l.c,
           (s.test * l.c) // s.n AS t_base, (s.test * l.c) % s.n AS t_rem,
           ((s.held - s.test) * l.c) // s.n AS v_base, ((s.held - s.test) * l.c) % s.n AS v_rem,
           s.test, s.held - s.test AS val
    FROM labels l, sizes s
),
r AS (
    SELECT *, row_number() OVER (ORDER BY t_rem DESC, is_canceled) AS t_order,
              row_number() OVER (ORDER BY v_rem DESC, is_canceled) AS v_order,
              test - sum(t_base) OVER () AS t_left, val - sum(v_base) OVER () AS v_left
    FROM q
),
quota AS (
    SELECT is_canceled, t_base + CASE WHEN t_order <= t_left THEN 1 ELSE 0 END AS tq,
           v_base + CASE WHEN v_order <= v_left THEN 1 ELSE 0 END AS vq
    FROM r
),
pos AS (
    SELECT row_id, is_canceled,
           row_number() OVER (PARTITION BY is_canceled ORDER BY md5('42:' || CAST(row_id AS VARCHAR)), row_id) - 1 AS p
    FROM cleaned
)
SELECT pos.row_id, CASE WHEN p < tq THEN 'test' WHEN p < tq + vq THEN 'validation' ELSE 'train' END AS dataset_split
FROM pos JOIN quota USING (is_canceled)
