SELECT * FROM products_clean
