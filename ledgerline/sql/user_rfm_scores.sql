WITH buyers AS (
  SELECT user_id, MAX("timestamp") AS last_purchase, COUNT(*) AS num_transactions,
         CAST(ROUND(SUM(CAST(amount AS DECIMAL(18,6))), 2) AS DOUBLE) AS total_amount
  FROM transactions_clean WHERE user_id IS NOT NULL AND declined = 0 GROUP BY user_id HAVING MAX("timestamp") IS NOT NULL
)
SELECT *, CAST(1 + (5 * (RANK() OVER (ORDER BY last_purchase) - 1)) // COUNT(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + (5 * (RANK() OVER (ORDER BY num_transactions) - 1)) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + (5 * (RANK() OVER (ORDER BY total_amount) - 1)) // COUNT(*) OVER () AS INTEGER) AS monetary_score
FROM buyers
