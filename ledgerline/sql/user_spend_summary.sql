SELECT user_id, COUNT(CASE WHEN declined = 0 THEN 1 END) AS num_transactions, CAST(ROUND(COALESCE(SUM(CASE WHEN declined = 0 THEN CAST(amount AS DECIMAL(18,6)) END), 0), 2) AS DOUBLE) AS total_amount,
       MIN(CASE WHEN declined = 0 THEN "timestamp" END) AS first_purchase,
       MAX(CASE WHEN declined = 0 THEN "timestamp" END) AS last_purchase,
       COUNT(CASE WHEN declined = 1 THEN 1 END) AS num_declined
FROM transactions_clean WHERE user_id IS NOT NULL GROUP BY user_id
