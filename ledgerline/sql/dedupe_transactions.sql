SELECT DISTINCT id, card_id, business_id, timezone('UTC', "timestamp") AS "timestamp", amount, declined, product_ids, user_id, lat, longitude, timezone('UTC', ingested_at) AS ingested_at FROM transactions_raw
