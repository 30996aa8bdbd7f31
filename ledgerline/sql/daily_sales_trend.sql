WITH d AS (
  SELECT date_of_sales, total_sales AS today_sales,
         LAG(total_sales) OVER (ORDER BY date_of_sales ASC NULLS FIRST) AS yesterday_sales
  FROM daily_sales
)
SELECT date_of_sales, today_sales, yesterday_sales,
       CAST(ROUND((CAST(today_sales AS DECIMAL(20,2)) - CAST(yesterday_sales AS DECIMAL(20,2))) * 100
             / CAST(NULLIF(yesterday_sales, 0) AS DECIMAL(20,2)), 2) AS DOUBLE) AS diff_percentual
FROM d ORDER BY date_of_sales ASC NULLS FIRST
