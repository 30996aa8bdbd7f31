WITH d AS (SELECT DISTINCT transaction_id, amount, "timestamp", lat, longitude, product_ids, user_id, card_id, business_id, declined, ingested_at FROM transactions_clean),
     m AS (SELECT transaction_id AS tid, MAX(ingested_at) AS mx FROM d GROUP BY 1)
SELECT d.* FROM d JOIN m ON d.transaction_id = m.tid AND d.ingested_at = m.mx
