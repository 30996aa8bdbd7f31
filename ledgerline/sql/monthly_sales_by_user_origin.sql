WITH o AS (SELECT user_id, CASE WHEN COUNT(DISTINCT origin) = 2 THEN 'BOTH' ELSE ANY_VALUE(origin) END AS origin
           FROM users_combined GROUP BY user_id)
SELECT CAST(date_trunc('month', t."timestamp") AS DATE) AS month, COALESCE(o.origin, 'UNKNOWN') AS origin,
       COUNT(CASE WHEN t.declined = 0 THEN 1 END) AS num_transactions,
       CAST(ROUND(COALESCE(SUM(CASE WHEN t.declined = 0 THEN CAST(t.amount AS DECIMAL(18,6)) END), 0), 2) AS DOUBLE) AS total_sales,
       COUNT(DISTINCT CASE WHEN t.declined = 0 THEN t.user_id END) AS num_users
FROM transactions_clean t LEFT JOIN o ON t.user_id = o.user_id
WHERE t."timestamp" IS NOT NULL GROUP BY 1, 2
