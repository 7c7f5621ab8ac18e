-- String profile columns of distinct applications, nulls filled with the most frequent
-- distinct-borrower value (ties to the smallest in code-point order).
WITH b AS (SELECT DISTINCT * FROM borrowers),
a AS (SELECT DISTINCT * FROM applications),
    gender AS (SELECT gender AS v FROM b WHERE gender IS NOT NULL GROUP BY gender
             ORDER BY count(*) DESC, gender LIMIT 1),
    contract_type AS (SELECT contract_type AS v FROM b WHERE contract_type IS NOT NULL GROUP BY contract_type
             ORDER BY count(*) DESC, contract_type LIMIT 1),
    income_type AS (SELECT income_type AS v FROM b WHERE income_type IS NOT NULL GROUP BY income_type
             ORDER BY count(*) DESC, income_type LIMIT 1),
    education AS (SELECT education AS v FROM b WHERE education IS NOT NULL GROUP BY education
             ORDER BY count(*) DESC, education LIMIT 1),
    family_status AS (SELECT family_status AS v FROM b WHERE family_status IS NOT NULL GROUP BY family_status
             ORDER BY count(*) DESC, family_status LIMIT 1),
    occupation AS (SELECT occupation AS v FROM b WHERE occupation IS NOT NULL GROUP BY occupation
             ORDER BY count(*) DESC, occupation LIMIT 1)
SELECT a.app_id,
       coalesce(a.gender, (SELECT v FROM gender)) AS gender,
       coalesce(a.contract_type, (SELECT v FROM contract_type)) AS contract_type,
       coalesce(a.income_type, (SELECT v FROM income_type)) AS income_type,
       coalesce(a.education, (SELECT v FROM education)) AS education,
       coalesce(a.family_status, (SELECT v FROM family_status)) AS family_status,
       coalesce(a.occupation, (SELECT v FROM occupation)) AS occupation
FROM a
