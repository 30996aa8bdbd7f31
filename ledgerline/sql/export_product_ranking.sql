WITH hits AS (
  SELECT u.pid AS product_id, COUNT(*) AS n
  FROM (SELECT unnest(list_distinct(product_ids)) AS pid FROM transactions_clean) u
  GROUP BY 1
)
SELECT p.product_id, p.name, p.price, p.colour, COALESCE(h.n, 0) AS total_sold
FROM products_clean p LEFT JOIN hits h ON h.product_id = p.product_id
ORDER BY total_sold DESC, product_id
