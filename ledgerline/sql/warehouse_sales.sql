WITH f AS (SELECT e.transaction_id, CAST(e."timestamp" AS DATE) AS transaction_date, e.amount AS total_ticket,
       e.sku AS product_sku, p.name AS product_name, p.price AS product_price
FROM (SELECT transaction_id, "timestamp", amount, unnest(product_ids) AS sku FROM transactions_clean) e
JOIN products_clean p ON e.sku = p.product_id)
SELECT p.warehouse_id, COUNT(*) AS units_sold, COUNT(DISTINCT f.transaction_id) AS num_transactions,
       COUNT(DISTINCT f.product_sku) AS num_products, CAST(ROUND(SUM(CAST(f.product_price AS DECIMAL(18,6))), 2) AS DOUBLE) AS listed_value
FROM f JOIN products_clean p ON p.product_id = f.product_sku GROUP BY p.warehouse_id
