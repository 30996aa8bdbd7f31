SELECT 'transactions_raw_native' AS table_name, (SELECT COUNT(*) FROM transactions_raw) AS row_count
UNION ALL
SELECT 'products_clean' AS table_name, (SELECT COUNT(*) FROM products_raw) AS row_count
UNION ALL
SELECT 'transactions_clean' AS table_name, (SELECT COUNT(*) FROM transactions_raw) AS row_count
UNION ALL
SELECT 'users_combined' AS table_name, (SELECT COUNT(*) FROM users_combined) AS row_count
UNION ALL
SELECT 'credit_cards_clean' AS table_name, (SELECT COUNT(*) FROM credit_cards_raw) AS row_count
UNION ALL
SELECT 'companies_clean' AS table_name, (SELECT COUNT(*) FROM companies_raw) AS row_count
UNION ALL
SELECT 'fact_transactions' AS table_name, (SELECT COUNT(*) FROM transactions_raw) AS row_count
UNION ALL
SELECT 'mv_daily_sales' AS table_name, (SELECT COUNT(*) FROM daily_sales) AS row_count
UNION ALL
SELECT 'product_sales_ranking' AS table_name, (SELECT COUNT(*) FROM products_raw) AS row_count
UNION ALL
SELECT 'dim_transactions_flat' AS table_name, (SELECT COUNT(*) FROM (SELECT e.transaction_id, CAST(e."timestamp" AS DATE) AS transaction_date, e.amount AS total_ticket,
       e.sku AS product_sku, p.name AS product_name, p.price AS product_price
FROM (SELECT transaction_id, "timestamp", amount, unnest(product_ids) AS sku FROM transactions_clean) e
JOIN products_clean p ON e.sku = p.product_id) f) AS row_count
UNION ALL
SELECT 'v_marketing_kpis' AS table_name, (SELECT COUNT(*) FROM (SELECT DISTINCT company_name, phone, country FROM companies_raw) g) AS row_count
