SELECT CAST("timestamp" AS DATE) AS transaction_date, CAST(ROUND(SUM(CAST(amount AS DECIMAL(18,6))), 2) AS DOUBLE) AS total
FROM transactions_clean WHERE year("timestamp") = 2021
GROUP BY 1 ORDER BY total DESC, transaction_date ASC LIMIT 5
