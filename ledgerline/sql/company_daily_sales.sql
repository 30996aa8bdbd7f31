SELECT business_id, CAST("timestamp" AS DATE) AS sales_date, CAST(ROUND(COALESCE(SUM(CASE WHEN declined = 0 THEN CAST(amount AS DECIMAL(18,6)) END), 0), 2) AS DOUBLE) AS total_sales, COUNT(CASE WHEN declined = 0 THEN 1 END) AS num_transactions,
       COUNT(CASE WHEN declined = 1 THEN 1 END) AS num_declined
FROM transactions_clean GROUP BY 1, 2
