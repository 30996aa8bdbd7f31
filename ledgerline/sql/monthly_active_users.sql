WITH ok AS (SELECT user_id, card_id, "timestamp", CAST(date_trunc('month', "timestamp") AS DATE) AS month
            FROM transactions_clean WHERE "timestamp" IS NOT NULL AND declined = 0),
     f AS (SELECT user_id, MIN(month) AS first_month FROM ok WHERE user_id IS NOT NULL GROUP BY 1),
     n AS (SELECT first_month AS month, COUNT(*) AS new_users FROM f GROUP BY 1)
SELECT ok.month, COUNT(DISTINCT ok.user_id) AS active_users, COUNT(DISTINCT ok.card_id) AS active_cards,
       COALESCE(ANY_VALUE(n.new_users), 0) AS new_users
FROM ok LEFT JOIN n ON ok.month = n.month GROUP BY ok.month
