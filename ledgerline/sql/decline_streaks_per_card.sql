WITH latest AS (
  SELECT d.* FROM (SELECT DISTINCT transaction_id, amount, "timestamp", lat, longitude, product_ids, user_id, card_id, business_id, declined, ingested_at FROM transactions_clean) d
  JOIN (SELECT transaction_id AS tid, MAX(ingested_at) AS mx FROM transactions_clean GROUP BY 1) m
    ON d.transaction_id = m.tid AND d.ingested_at = m.mx),
  r AS (SELECT card_id, transaction_id, "timestamp", declined,
               ROW_NUMBER() OVER (PARTITION BY card_id ORDER BY "timestamp", transaction_id) AS pos
        FROM latest WHERE card_id IS NOT NULL AND "timestamp" IS NOT NULL AND declined IS NOT NULL),
  dd AS (SELECT card_id, pos - ROW_NUMBER() OVER (PARTITION BY card_id ORDER BY pos) AS grp FROM r WHERE declined = 1),
  s AS (SELECT card_id, MAX(n) AS streak FROM (SELECT card_id, grp, COUNT(*) AS n FROM dd GROUP BY 1, 2) x GROUP BY 1)
SELECT r.card_id, COUNT(*) AS num_payments, COUNT(CASE WHEN declined = 1 THEN 1 END) AS num_declined,
       COALESCE(ANY_VALUE(s.streak), 0) AS longest_decline_streak, MAX(r."timestamp") AS last_payment
FROM r LEFT JOIN s ON r.card_id = s.card_id GROUP BY r.card_id
