-- Every transaction with the category, rate and tenor of each catalogue row of its product.
SELECT t.transaction_id, t.client_id, t.product_id, t.amount, t.days_since, t.channel, t.memo,
       t.posted_at, t.loaded_at, p.category, p.interest_rate, p.tenor_months
FROM txns t LEFT JOIN loan_products p ON t.product_id = p.product_id
