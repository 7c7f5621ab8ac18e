-- Confusion counts of the bureau risk score 1 - ext_score at threshold 0.5.
WITH r AS (
    SELECT target AS y, CAST(1.0 AS DOUBLE) - ext_score AS s
    FROM (SELECT DISTINCT * FROM borrowers)
    WHERE ext_score IS NOT NULL AND NOT isnan(ext_score))
SELECT CAST(count(*) FILTER (WHERE y = 0 AND s < 0.5) AS BIGINT) AS tn,
       CAST(count(*) FILTER (WHERE y = 0 AND s >= 0.5) AS BIGINT) AS fp,
       CAST(count(*) FILTER (WHERE y = 1 AND s < 0.5) AS BIGINT) AS fn,
       CAST(count(*) FILTER (WHERE y = 1 AND s >= 0.5) AS BIGINT) AS tp
FROM r
