SELECT id AS product_id, product_name AS name,
       CAST(trim(replace(warehouse_id, 'WH-', '')) AS BIGINT) AS warehouse_id,
       CAST(trim(price) AS DOUBLE) AS price,
       weight, colour, category, brand, cost, launch_date
FROM products_raw
