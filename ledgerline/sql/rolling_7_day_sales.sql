SELECT a.date_of_sales,
       CAST(ROUND(SUM(CAST(b.total_sales AS DECIMAL(20,2))), 2) AS DOUBLE) AS rolling_7d_sales,
       CAST(SUM(b.num_transactions) AS BIGINT) AS rolling_7d_transactions
FROM daily_sales a JOIN daily_sales b
  ON b.date_of_sales BETWEEN a.date_of_sales - INTERVAL 6 DAY AND a.date_of_sales
WHERE a.date_of_sales IS NOT NULL
GROUP BY a.date_of_sales
