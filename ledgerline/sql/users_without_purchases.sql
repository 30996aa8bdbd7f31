SELECT u.user_id, u.origin FROM users_combined u
WHERE NOT EXISTS (SELECT 1 FROM transactions_raw t WHERE t.user_id = u.user_id)
