-- Spend per client and category over transaction-product pairs with a category.
WITH p AS (
    SELECT t.client_id, t.amount, p.category
    FROM txns t JOIN loan_products p ON t.product_id = p.product_id
    WHERE t.client_id IS NOT NULL AND p.category IS NOT NULL)
SELECT client_id,
       CAST(coalesce(sum(amount) FILTER (WHERE category = 'auto_loan'), 0) AS DOUBLE) AS spent_auto_loan,
       CAST(coalesce(sum(amount) FILTER (WHERE category = 'card'), 0) AS DOUBLE) AS spent_card,
       CAST(coalesce(sum(amount) FILTER (WHERE category = 'cash_loan'), 0) AS DOUBLE) AS spent_cash_loan,
       CAST(coalesce(sum(amount) FILTER (WHERE category = 'consumer_loan'), 0) AS DOUBLE) AS spent_consumer_loan,
       CAST(coalesce(sum(amount) FILTER (WHERE category = 'microloan'), 0) AS DOUBLE) AS spent_microloan,
       CAST(coalesce(sum(amount) FILTER (WHERE category = 'mortgage'), 0) AS DOUBLE) AS spent_mortgage,
       CAST(coalesce(sum(amount) FILTER (WHERE category = 'overdraft'), 0) AS DOUBLE) AS spent_overdraft
FROM p GROUP BY client_id
