WITH seen AS (SELECT user_id, COUNT(*) AS n, MAX("timestamp") AS last FROM transactions_raw GROUP BY user_id),
     cards AS (SELECT user_id, COUNT(*) AS n FROM credit_cards_raw GROUP BY user_id),
     listed AS (SELECT user_id, COUNT(*) AS n FROM users_combined GROUP BY user_id)
SELECT l.user_id, l.n AS user_rows, COALESCE(c.n, 0) AS card_rows, COALESCE(s.n, 0) AS transaction_rows
FROM listed l LEFT JOIN cards c USING (user_id) LEFT JOIN seen s ON s.user_id = l.user_id
WHERE s.last IS NULL OR s.last < TIMESTAMP '2023-01-02 00:00:00'
