-- Per-client transaction count, spend, mean ticket and recency, no defaults.
SELECT client_id,
       CAST(count(*) AS BIGINT) AS n_transactions,
       CAST(coalesce(sum(amount), 0) AS DOUBLE) AS total_spent,
       CAST(CASE WHEN count(amount) > 0 THEN CAST(sum(amount) AS DOUBLE) / count(amount) END AS DOUBLE) AS avg_ticket,
       CAST(min(days_since) AS INTEGER) AS days_since_last
FROM txns WHERE client_id IS NOT NULL GROUP BY client_id
