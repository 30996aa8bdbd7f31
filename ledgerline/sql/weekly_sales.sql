SELECT CAST(date_trunc('week', CAST("timestamp" AS DATE)) AS DATE) AS week_start, CAST(ROUND(COALESCE(SUM(CASE WHEN declined = 0 THEN CAST(amount AS DECIMAL(18,6)) END), 0), 2) AS DOUBLE) AS total_sales,
       COUNT(CASE WHEN declined = 0 THEN 1 END) AS num_transactions, CAST(COUNT(DISTINCT CAST("timestamp" AS DATE)) AS INTEGER) AS active_days
FROM transactions_clean WHERE "timestamp" IS NOT NULL GROUP BY 1
