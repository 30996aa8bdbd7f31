SELECT date_of_sales, total_sales, num_transactions,
       LAG(total_sales) OVER days AS yesterday_sales,
       CAST(ROUND((CAST(total_sales AS DECIMAL(20,2)) - CAST(LAG(total_sales) OVER days AS DECIMAL(20,2))) * 100
             / CAST(NULLIF(LAG(total_sales) OVER days, 0) AS DECIMAL(20,2)), 2) AS DOUBLE) AS diff_percentual,
       CAST(ROUND(SUM(CAST(total_sales AS DECIMAL(20,2))) OVER (
         PARTITION BY year(date_of_sales) ORDER BY date_of_sales
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DOUBLE) AS ytd_sales
FROM daily_sales WINDOW days AS (ORDER BY date_of_sales ASC NULLS FIRST)
