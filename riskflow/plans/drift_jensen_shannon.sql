-- Jensen-Shannon distance of value shares, categorical group. Shared columns of distinct borrowers (reference) and applications (current), nulls, NaN and infinities dropped.
WITH sides AS (
    SELECT 'reference' AS side, gender, contract_type, income_type, education, family_status, occupation, region_rating, own_car, n_children, age_years, employed_years, income, credit_amount, annuity, balance, ext_score FROM (SELECT DISTINCT * FROM borrowers)
    UNION ALL
    SELECT 'current', gender, contract_type, income_type, education, family_status, occupation, region_rating, own_car, n_children, age_years, employed_years, income, credit_amount, annuity, balance, ext_score FROM (SELECT DISTINCT * FROM applications)),
long AS (
    SELECT side, 'gender' AS column_name, CAST(NULL AS DOUBLE) AS num, CAST(gender AS VARCHAR) AS cat FROM sides
    UNION ALL
    SELECT side, 'contract_type' AS column_name, CAST(NULL AS DOUBLE) AS num, CAST(contract_type AS VARCHAR) AS cat FROM sides
    UNION ALL
    SELECT side, 'income_type' AS column_name, CAST(NULL AS DOUBLE) AS num, CAST(income_type AS VARCHAR) AS cat FROM sides
    UNION ALL
    SELECT side, 'education' AS column_name, CAST(NULL AS DOUBLE) AS num, CAST(education AS VARCHAR) AS cat FROM sides
    UNION ALL
    SELECT side, 'family_status' AS column_name, CAST(NULL AS DOUBLE) AS num, CAST(family_status AS VARCHAR) AS cat FROM sides
    UNION ALL
    SELECT side, 'occupation' AS column_name, CAST(NULL AS DOUBLE) AS num, CAST(occupation AS VARCHAR) AS cat FROM sides
    UNION ALL
    SELECT side, 'region_rating' AS column_name, CAST(region_rating AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS cat FROM sides
    UNION ALL
    SELECT side, 'own_car' AS column_name, CAST(NULL AS DOUBLE) AS num, CAST(own_car AS VARCHAR) AS cat FROM sides
    UNION ALL
    SELECT side, 'n_children' AS column_name, CAST(n_children AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS cat FROM sides
    UNION ALL
    SELECT side, 'age_years' AS column_name, CAST(age_years AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS cat FROM sides
    UNION ALL
    SELECT side, 'employed_years' AS column_name, CAST(employed_years AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS cat FROM sides
    UNION ALL
    SELECT side, 'income' AS column_name, CAST(income AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS cat FROM sides
    UNION ALL
    SELECT side, 'credit_amount' AS column_name, CAST(credit_amount AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS cat FROM sides
    UNION ALL
    SELECT side, 'annuity' AS column_name, CAST(annuity AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS cat FROM sides
    UNION ALL
    SELECT side, 'balance' AS column_name, CAST(balance AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS cat FROM sides
    UNION ALL
    SELECT side, 'ext_score' AS column_name, CAST(ext_score AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS cat FROM sides),
vals AS (
    SELECT * FROM long
    WHERE cat IS NOT NULL OR (num IS NOT NULL AND NOT isnan(num) AND NOT isinf(num))),
stats AS (
    SELECT column_name,
           CASE WHEN column_name IN ('region_rating', 'n_children', 'age_years', 'employed_years', 'income', 'credit_amount', 'annuity', 'balance', 'ext_score') THEN 'num' ELSE 'cat' END AS column_type,
           count(DISTINCT num) + count(DISTINCT cat) AS d,
           count(*) FILTER (WHERE side = 'reference') AS r,
           count(*) FILTER (WHERE side = 'current') AS c
    FROM vals GROUP BY column_name),
choice AS (
    SELECT *,
           CASE WHEN column_type = 'num' AND d > 5 THEN CASE WHEN r <= 1000 THEN 'ks' ELSE 'wasserstein' END
                WHEN d > 2 THEN CASE WHEN r <= 1000 THEN 'chi_square' ELSE 'jensen_shannon' END
                ELSE CASE WHEN r <= 1000 THEN 'z' ELSE 'jensen_shannon' END END AS test
    FROM stats),
counts AS (
    SELECT column_name, num, cat,
           count(*) FILTER (WHERE side = 'reference') AS n_ref,
           count(*) FILTER (WHERE side = 'current') AS n_cur
    FROM vals GROUP BY column_name, num, cat),
shares AS (
    SELECT k.column_name, CAST(k.n_ref AS DOUBLE) / s.r AS p, CAST(k.n_cur AS DOUBLE) / s.c AS q
    FROM counts k JOIN choice s USING (column_name)
    WHERE s.column_type = 'cat' OR s.d <= 5),
terms AS (
    SELECT column_name,
           CASE WHEN p > 0 THEN p * ln(p / ((p + q) / 2)) ELSE 0 END
           + CASE WHEN q > 0 THEN q * ln(q / ((p + q) / 2)) ELSE 0 END AS t
    FROM shares)
SELECT column_name, CAST(sqrt(greatest(0.5 * sum(t), 0)) AS DOUBLE) AS distance,
       sqrt(greatest(0.5 * sum(t), 0)) >= 0.1 AS drifted
FROM terms GROUP BY column_name
