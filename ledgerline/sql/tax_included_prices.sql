SELECT product_id, price, CAST(ROUND(CAST(price AS DECIMAL(18,6)) * CAST('1.21' AS DECIMAL(10,6)), 2) AS DOUBLE) AS tax_included_price
FROM products_clean
