-- Numeric profile columns of distinct applications, nulls filled with distinct-borrower medians.
WITH b AS (SELECT DISTINCT * FROM borrowers),
a AS (SELECT DISTINCT * FROM applications),
m AS (SELECT median(CAST(region_rating AS DOUBLE)) AS region_rating,
             median(CAST(own_car AS DOUBLE)) AS own_car,
             median(CAST(n_children AS DOUBLE)) AS n_children,
             median(CAST(age_years AS DOUBLE)) AS age_years,
             median(employed_years) AS employed_years, median(income) AS income,
             median(credit_amount) AS credit_amount, median(annuity) AS annuity,
             median(balance) AS balance, median(ext_score) AS ext_score
      FROM b)
SELECT a.app_id,
       CAST(coalesce(CAST(a.region_rating AS DOUBLE), m.region_rating) AS DOUBLE) AS region_rating,
       CAST(coalesce(CAST(a.own_car AS DOUBLE), m.own_car) AS DOUBLE) AS own_car,
       CAST(coalesce(CAST(a.n_children AS DOUBLE), m.n_children) AS DOUBLE) AS n_children,
       CAST(coalesce(CAST(a.age_years AS DOUBLE), m.age_years) AS DOUBLE) AS age_years,
       CAST(coalesce(a.employed_years, m.employed_years) AS DOUBLE) AS employed_years,
       CAST(coalesce(a.income, m.income) AS DOUBLE) AS income,
       CAST(coalesce(a.credit_amount, m.credit_amount) AS DOUBLE) AS credit_amount,
       CAST(coalesce(a.annuity, m.annuity) AS DOUBLE) AS annuity,
       CAST(coalesce(a.balance, m.balance) AS DOUBLE) AS balance,
       CAST(coalesce(a.ext_score, m.ext_score) AS DOUBLE) AS ext_score
FROM a, m
