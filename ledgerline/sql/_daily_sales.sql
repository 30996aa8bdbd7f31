SELECT CAST("timestamp" AS DATE) AS date_of_sales,
       CAST(ROUND(SUM(CASE WHEN declined = 0 THEN CAST(amount AS DECIMAL(18,6)) ELSE 0 END), 2) AS DOUBLE) AS total_sales,
       COUNT(CASE WHEN declined = 0 THEN 1 END) AS num_transactions
FROM transactions_clean
GROUP BY 1
