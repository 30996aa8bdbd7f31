SELECT e.transaction_id, CAST(e."timestamp" AS DATE) AS transaction_date, e.amount AS total_ticket,
       e.sku AS product_sku, p.name AS product_name, p.price AS product_price
FROM (SELECT transaction_id, "timestamp", amount, unnest(product_ids) AS sku FROM transactions_clean) e
JOIN products_clean p ON e.sku = p.product_id
