WITH u AS (SELECT business_id, user_id, COUNT(DISTINCT transaction_id) AS n FROM transactions_clean
           WHERE declined = 0 AND user_id IS NOT NULL AND business_id IS NOT NULL GROUP BY 1, 2)
SELECT business_id, COUNT(*) AS num_customers, COUNT(CASE WHEN n >= 2 THEN 1 END) AS repeat_customers,
       COUNT(CASE WHEN n >= 2 THEN 1 END) / COUNT(*) AS repeat_rate
FROM u GROUP BY business_id
