WITH a AS (SELECT id, COUNT(*) AS n FROM american_users_raw GROUP BY id),
     e AS (SELECT id, COUNT(*) AS n FROM european_users_raw GROUP BY id),
     t AS (SELECT user_id, COUNT(*) AS n FROM transactions_raw WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT a.id AS user_id, a.n AS american_rows, e.n AS european_rows, COALESCE(t.n, 0) AS transactions
FROM a JOIN e ON a.id = e.id LEFT JOIN t ON t.user_id = a.id
