-- Grid point with the best business score of the bureau risk score; lowest index on ties.
WITH r AS (
    SELECT target AS y, CAST(1.0 AS DOUBLE) - ext_score AS s
    FROM (SELECT DISTINCT * FROM borrowers)
    WHERE ext_score IS NOT NULL AND NOT isnan(ext_score)),
k AS (
    SELECT y, len(list_filter(
               list_transform(range(50), lambda i: CAST(0.05 AS DOUBLE) + CAST(i AS DOUBLE) * (CAST(0.9 AS DOUBLE) / 49)),
               lambda t: t <= s)) AS k
    FROM r),
per_k AS (
    SELECT CAST(b.i AS INTEGER) AS k,
           count(k.y) FILTER (WHERE k.y = 1) AS pos, count(k.y) FILTER (WHERE k.y = 0) AS neg
    FROM range(51) b(i) LEFT JOIN k ON k.k = b.i GROUP BY b.i),
cum AS (
    SELECT k, sum(pos) OVER (ORDER BY k DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pos_ge,
           sum(neg) OVER (ORDER BY k DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS neg_ge,
           sum(pos) OVER () AS p, sum(neg) OVER () AS n
    FROM per_k),
g AS (
    SELECT CAST(k - 1 AS INTEGER) AS grid_index,
           CAST(0.05 AS DOUBLE) + CAST(k - 1 AS DOUBLE) * (CAST(0.9 AS DOUBLE) / 49) AS threshold,
           neg_ge AS fp, pos_ge AS tp, p, n
    FROM cum WHERE k >= 1),
s AS (
    SELECT grid_index, threshold,
           CAST(CASE WHEN 10 * p + n > 0 THEN 1 - CAST(10 * (p - tp) + fp AS DOUBLE) / (10 * p + n) END AS DOUBLE) AS business_score
    FROM g)
SELECT grid_index, threshold, business_score FROM s
ORDER BY business_score DESC NULLS LAST, grid_index LIMIT 1
