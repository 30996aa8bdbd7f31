WITH r AS (SELECT row_number() OVER () AS rid, product_ids FROM transactions_clean),
     e AS (SELECT rid, unnest(product_ids) AS product_id FROM r)
SELECT product_id, COUNT(*) AS occurrences, COUNT(DISTINCT rid) AS transactions
FROM e WHERE product_id NOT IN (SELECT id FROM products_raw)
GROUP BY product_id
