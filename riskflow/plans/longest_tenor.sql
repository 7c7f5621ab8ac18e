-- Longest product tenor over each client's transaction-product pairs.
SELECT t.client_id, CAST(max(p.tenor_months) AS INTEGER) AS max_tenor
FROM txns t LEFT JOIN loan_products p ON t.product_id = p.product_id
WHERE t.client_id IS NOT NULL GROUP BY t.client_id
