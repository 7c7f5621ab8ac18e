-- Exact ROC area of the bureau risk score: share of (default, non-default) pairs ranked right, ties one half.
WITH r AS (
    SELECT target AS y, CAST(1.0 AS DOUBLE) - ext_score AS s
    FROM (SELECT DISTINCT * FROM borrowers)
    WHERE ext_score IS NOT NULL AND NOT isnan(ext_score)),
ranked AS (SELECT y, rank() OVER (ORDER BY s) AS lo, count(*) OVER (PARTITION BY s) AS ties FROM r),
agg AS (
    SELECT sum(CASE WHEN y = 1 THEN lo + (ties - 1) / 2.0 END) AS rank_sum,
           count(*) FILTER (WHERE y = 1) AS n_pos, count(*) FILTER (WHERE y = 0) AS n_neg
    FROM ranked)
SELECT CAST(CASE WHEN n_pos > 0 AND n_neg > 0
                 THEN (rank_sum - n_pos * (n_pos + 1) / 2.0) / (CAST(n_pos AS DOUBLE) * n_neg) END AS DOUBLE) AS auc,
       CAST(n_pos AS BIGINT) AS n_pos, CAST(n_neg AS BIGINT) AS n_neg
FROM agg
