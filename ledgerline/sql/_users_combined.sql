SELECT id AS user_id, name, surname, phone, email, birth_date, country, city, postal_code, address, state, 'USA' AS origin
FROM american_users_raw
UNION ALL
SELECT id AS user_id, name, surname, phone, email, birth_date, country, city, postal_code, address, state, 'EU' AS origin
FROM european_users_raw
