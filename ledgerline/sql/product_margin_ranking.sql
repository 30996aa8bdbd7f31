WITH units AS (
  SELECT p.* FROM (SELECT unnest(product_ids) AS pid FROM transactions_clean WHERE declined = 0) e
  JOIN products_clean p ON p.product_id = e.pid)
SELECT product_id, COUNT(*) AS units,
       CAST(ROUND(COUNT(*) * CAST(ANY_VALUE(price) AS DECIMAL(18,6)), 2) AS DOUBLE) AS revenue,
       CAST(ROUND(COUNT(*) * (CAST(ANY_VALUE(price) AS DECIMAL(18,6)) - CAST(ANY_VALUE(cost) AS DECIMAL(18,6))), 2) AS DOUBLE) AS margin
FROM units GROUP BY product_id
ORDER BY margin DESC NULLS LAST
