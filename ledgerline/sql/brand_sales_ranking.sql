WITH units AS (
  SELECT p.* FROM (SELECT unnest(product_ids) AS pid FROM transactions_clean WHERE declined = 0) e
  JOIN products_clean p ON p.product_id = e.pid), b AS (SELECT brand, COUNT(*) AS units, SUM(CAST(price AS DECIMAL(18,6))) AS r FROM units GROUP BY brand)
SELECT brand, units, CAST(ROUND(r, 2) AS DOUBLE) AS revenue, CAST(RANK() OVER (ORDER BY r DESC NULLS LAST) AS INTEGER) AS rank FROM b
