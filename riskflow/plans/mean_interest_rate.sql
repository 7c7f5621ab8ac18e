-- Plain mean of product interest rates over each client's transaction-product pairs.
SELECT t.client_id, CAST(avg(p.interest_rate) AS DOUBLE) AS avg_interest_rate
FROM txns t LEFT JOIN loan_products p ON t.product_id = p.product_id
WHERE t.client_id IS NOT NULL GROUP BY t.client_id
