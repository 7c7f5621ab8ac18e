-- Transaction summary of every distinct borrower with zero activity and 999-day defaults.
WITH b AS (SELECT DISTINCT client_id FROM borrowers),
t AS (
    SELECT client_id, count(*) AS n, sum(amount) AS spent, count(amount) AS n_amount,
           min(days_since) AS d
    FROM txns WHERE client_id IS NOT NULL GROUP BY client_id)
SELECT b.client_id,
       CAST(coalesce(t.n, 0) AS BIGINT) AS n_transactions,
       CAST(coalesce(t.spent, 0) AS DOUBLE) AS total_spent,
       CAST(CASE WHEN t.n_amount > 0 THEN CAST(t.spent AS DOUBLE) / t.n_amount ELSE 0 END AS DOUBLE) AS avg_ticket,
       CAST(coalesce(t.d, 999) AS INTEGER) AS days_since_last
FROM b LEFT JOIN t USING (client_id)
