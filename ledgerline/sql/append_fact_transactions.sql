SELECT transaction_id, amount, "timestamp", lat, longitude, product_ids, user_id, card_id, business_id, declined, CAST("timestamp" AS DATE) AS transaction_date FROM transactions_clean
