SELECT date_of_sales, total_sales,
       CAST(ROUND(SUM(CAST(total_sales AS DECIMAL(20,2))) OVER (
         PARTITION BY year(date_of_sales) ORDER BY date_of_sales
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DOUBLE) AS ytd_sales
FROM daily_sales ORDER BY date_of_sales
