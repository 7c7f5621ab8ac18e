-- The assembled client table: distinct borrowers with activity summary and product mix.
WITH b AS (SELECT DISTINCT * FROM borrowers),
t AS (
    SELECT client_id, count(*) AS n_transactions, sum(amount) AS spent,
           count(amount) AS n_amount, min(days_since) AS days_since_last
    FROM txns WHERE client_id IS NOT NULL GROUP BY client_id),
p AS (
    SELECT t.client_id, t.amount, p.category, p.interest_rate, p.tenor_months
    FROM txns t LEFT JOIN loan_products p ON t.product_id = p.product_id
    WHERE t.client_id IS NOT NULL),
m AS (
    SELECT client_id, count(category) AS cat_pairs,
           sum(amount) FILTER (WHERE category = 'auto_loan') AS s_auto_loan,
           sum(amount) FILTER (WHERE category = 'card') AS s_card,
           sum(amount) FILTER (WHERE category = 'cash_loan') AS s_cash_loan,
           sum(amount) FILTER (WHERE category = 'consumer_loan') AS s_consumer_loan,
           sum(amount) FILTER (WHERE category = 'microloan') AS s_microloan,
           sum(amount) FILTER (WHERE category = 'mortgage') AS s_mortgage,
           sum(amount) FILTER (WHERE category = 'overdraft') AS s_overdraft,
           avg(interest_rate) AS avg_interest_rate, max(tenor_months) AS max_tenor
    FROM p GROUP BY client_id)
SELECT b.*,
       CAST(coalesce(t.n_transactions, 0) AS BIGINT) AS n_transactions,
       CAST(coalesce(t.spent, 0) AS DOUBLE) AS total_spent,
       CAST(CASE WHEN t.n_amount > 0 THEN CAST(t.spent AS DOUBLE) / t.n_amount ELSE 0 END AS DOUBLE) AS avg_ticket,
       CAST(coalesce(t.days_since_last, 999) AS INTEGER) AS days_since_last,
       CAST(CASE WHEN m.cat_pairs > 0 THEN coalesce(m.s_auto_loan, 0) END AS DOUBLE) AS spent_auto_loan,
       CAST(CASE WHEN m.cat_pairs > 0 THEN coalesce(m.s_card, 0) END AS DOUBLE) AS spent_card,
       CAST(CASE WHEN m.cat_pairs > 0 THEN coalesce(m.s_cash_loan, 0) END AS DOUBLE) AS spent_cash_loan,
       CAST(CASE WHEN m.cat_pairs > 0 THEN coalesce(m.s_consumer_loan, 0) END AS DOUBLE) AS spent_consumer_loan,
       CAST(CASE WHEN m.cat_pairs > 0 THEN coalesce(m.s_microloan, 0) END AS DOUBLE) AS spent_microloan,
       CAST(CASE WHEN m.cat_pairs > 0 THEN coalesce(m.s_mortgage, 0) END AS DOUBLE) AS spent_mortgage,
       CAST(CASE WHEN m.cat_pairs > 0 THEN coalesce(m.s_overdraft, 0) END AS DOUBLE) AS spent_overdraft,
       CAST(CASE WHEN m.cat_pairs > 0 THEN m.avg_interest_rate END AS DOUBLE) AS avg_interest_rate,
       CAST(CASE WHEN m.cat_pairs > 0 THEN m.max_tenor END AS INTEGER) AS max_tenor
FROM b LEFT JOIN t USING (client_id) LEFT JOIN m USING (client_id)
