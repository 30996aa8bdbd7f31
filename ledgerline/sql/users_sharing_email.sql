WITH e AS (
  SELECT id, lower(trim(email)) AS email FROM american_users_raw WHERE email IS NOT NULL
  UNION ALL SELECT id, lower(trim(email)) FROM european_users_raw WHERE email IS NOT NULL
)
SELECT email, COUNT(DISTINCT id) AS num_users, list_sort(list_distinct(list(id))) AS user_ids
FROM e GROUP BY email HAVING COUNT(DISTINCT id) >= 2
