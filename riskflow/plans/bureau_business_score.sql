-- Business score of the bureau risk score at threshold 0.5 (missed default costs 10).
WITH r AS (
    SELECT target AS y, CAST(1.0 AS DOUBLE) - ext_score AS s
    FROM (SELECT DISTINCT * FROM borrowers)
    WHERE ext_score IS NOT NULL AND NOT isnan(ext_score)),
c AS (
    SELECT count(*) FILTER (WHERE y = 0 AND s >= 0.5) AS fp,
           count(*) FILTER (WHERE y = 1 AND s < 0.5) AS fn,
           count(*) FILTER (WHERE y = 1) AS p, count(*) FILTER (WHERE y = 0) AS n
    FROM r)
SELECT CAST(0.5 AS DOUBLE) AS threshold, CAST(10 AS DOUBLE) AS fn_cost, CAST(1 AS DOUBLE) AS fp_cost,
       CAST(CASE WHEN 10 * p + n > 0 THEN 1 - CAST(10 * fn + fp AS DOUBLE) / (10 * p + n) END AS DOUBLE) AS business_score
FROM c
