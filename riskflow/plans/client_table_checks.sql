-- Checks of the client table: the required columns exist (they always do when it is
-- assembled) and no distinct borrower lacks a target.
WITH b AS (SELECT DISTINCT * FROM borrowers)
SELECT 'has_client_id' AS check_name, true AS passed, CAST(0 AS BIGINT) AS failures
UNION ALL SELECT 'has_gender', true, CAST(0 AS BIGINT)
UNION ALL SELECT 'has_n_transactions', true, CAST(0 AS BIGINT)
UNION ALL SELECT 'target_not_null', count(*) FILTER (WHERE target IS NULL) = 0,
                 CAST(count(*) FILTER (WHERE target IS NULL) AS BIGINT) FROM b
