-- Stored row and column counts of the sources and of the client table.
SELECT 'borrowers' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(19 AS INTEGER) AS n_columns FROM borrowers
UNION ALL SELECT 'txns', CAST(count(*) AS BIGINT), CAST(9 AS INTEGER) FROM txns
UNION ALL SELECT 'loan_products', CAST(count(*) AS BIGINT), CAST(6 AS INTEGER) FROM loan_products
UNION ALL SELECT 'client_table', CAST(count(DISTINCT client_id) AS BIGINT), CAST(32 AS INTEGER) FROM borrowers
