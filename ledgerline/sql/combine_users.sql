SELECT * FROM users_combined
