WITH units AS (
  SELECT p.* FROM (SELECT unnest(product_ids) AS pid FROM transactions_clean WHERE declined = 0) e
  JOIN products_clean p ON p.product_id = e.pid)
SELECT category, COUNT(*) AS units, CAST(ROUND(SUM(CAST(price AS DECIMAL(18,6))), 2) AS DOUBLE) AS revenue, COUNT(DISTINCT product_id) AS num_products
FROM units GROUP BY category
