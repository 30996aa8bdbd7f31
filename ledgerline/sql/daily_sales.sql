SELECT * FROM daily_sales
