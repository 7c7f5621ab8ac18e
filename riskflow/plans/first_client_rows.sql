-- The first 2,000 distinct borrowers in application-time order, numbered.
WITH b AS (SELECT DISTINCT client_id, applied_at FROM borrowers),
r AS (SELECT CAST(row_number() OVER (ORDER BY applied_at, client_id) AS INTEGER) AS row_number,
             client_id, applied_at FROM b)
SELECT row_number, client_id, applied_at FROM r WHERE row_number <= 2000
