WITH r AS (SELECT row_number() OVER () AS rid, list_distinct(product_ids) AS ids FROM transactions_clean),
     e AS (SELECT DISTINCT rid, unnest(ids) AS pid FROM r),
     k AS (SELECT * FROM e WHERE pid IN (SELECT id FROM products_raw))
SELECT a.pid AS product_a, b.pid AS product_b, COUNT(*) AS support
FROM k a JOIN k b ON a.rid = b.rid AND a.pid < b.pid
GROUP BY 1, 2 HAVING COUNT(*) >= 2
