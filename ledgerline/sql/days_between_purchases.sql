WITH ok AS (SELECT user_id, "timestamp" FROM transactions_clean WHERE declined = 0 AND user_id IS NOT NULL AND "timestamp" IS NOT NULL),
     g AS (SELECT user_id, (epoch_us("timestamp") - epoch_us(LAG("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp"))) / 86400000000.0 AS gap FROM ok)
SELECT user_id, COUNT(*) AS num_purchases, AVG(gap) AS avg_gap_days, MAX(gap) AS max_gap_days FROM g GROUP BY user_id
