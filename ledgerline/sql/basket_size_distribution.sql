SELECT CAST(len(product_ids) AS INTEGER) AS basket_size, COUNT(*) AS num_transactions,
       COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM transactions_clean GROUP BY 1
