WITH h AS (SELECT DISTINCT id AS card_id, user_id FROM credit_cards_raw WHERE user_id IS NOT NULL),
     m AS (SELECT card_id, MIN(user_id) AS holder_user_id FROM h GROUP BY card_id)
SELECT t.id, t.card_id, t.user_id, m.holder_user_id
FROM transactions_raw t JOIN m ON t.card_id = m.card_id
WHERE t.user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM h WHERE h.card_id = t.card_id AND h.user_id = t.user_id)
