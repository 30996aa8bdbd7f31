WITH v AS (SELECT id, card_id, business_id, timezone('UTC', "timestamp") AS "timestamp", amount, declined, product_ids, user_id, lat, longitude, timezone('UTC', ingested_at) AS ingested_at, COUNT(*) AS c FROM transactions_raw GROUP BY ALL)
SELECT id, SUM(c)::BIGINT AS copies, COUNT(*) AS versions, MIN(ingested_at) AS first_ingested_at, MAX(ingested_at) AS last_ingested_at
FROM v GROUP BY id HAVING SUM(c) > 1
