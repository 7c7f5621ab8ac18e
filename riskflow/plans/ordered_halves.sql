-- Distinct borrowers in application-time order: the first floor(n / 2) are the reference half.
WITH b AS (SELECT DISTINCT client_id, applied_at FROM borrowers),
r AS (SELECT client_id, applied_at, row_number() OVER (ORDER BY applied_at, client_id) AS rn,
             count(*) OVER () AS n FROM b)
SELECT client_id, applied_at, CASE WHEN rn <= n // 2 THEN 'reference' ELSE 'current' END AS side FROM r
