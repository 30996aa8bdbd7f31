WITH h AS (SELECT id AS card_id, MIN(user_id) AS holder_user_id FROM credit_cards_raw GROUP BY id),
     u AS (SELECT card_id, COUNT(*) AS num_transactions, COUNT(DISTINCT user_id) AS num_users, CAST(ROUND(COALESCE(SUM(CASE WHEN declined = 0 THEN CAST(amount AS DECIMAL(18,6)) END), 0), 2) AS DOUBLE) AS total_amount
           FROM transactions_clean WHERE card_id IS NOT NULL GROUP BY card_id)
SELECT u.card_id, h.holder_user_id, u.num_transactions, u.num_users, u.total_amount
FROM u LEFT JOIN h ON u.card_id = h.card_id
