WITH v AS (
  SELECT user_id, CAST(ROUND(SUM(CAST(amount AS DECIMAL(18,6))), 2) AS DOUBLE) AS total_amount, MAX(amount) AS max_amount,
         (CASE WHEN COUNT(amount) = 0 THEN NULL ELSE sign(CAST((SUM(CAST(amount AS DECIMAL(18,6)))) * 1000000 AS HUGEINT)) * ((2 * abs(CAST((SUM(CAST(amount AS DECIMAL(18,6)))) * 1000000 AS HUGEINT)) + (CAST(COUNT(amount) AS HUGEINT) * 10000)) // (2 * (CAST(COUNT(amount) AS HUGEINT) * 10000))) / 100.0 END) AS ticket_average,
         COUNT(DISTINCT transaction_id) AS num_transactions
  FROM transactions_clean WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT u.user_id, u.name || ' ' || u.surname AS name, u.email, v.total_amount, v.max_amount,
       v.ticket_average, v.num_transactions
FROM v JOIN users_combined u ON v.user_id = u.user_id
WHERE v.total_amount > 500
ORDER BY total_amount DESC
