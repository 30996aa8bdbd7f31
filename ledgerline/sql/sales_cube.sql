WITH company_country AS (
  SELECT company_id AS business_id, MIN(NULLIF(upper(trim(country)), '')) AS country FROM companies_raw GROUP BY company_id
), origins AS (
  SELECT user_id, CASE WHEN COUNT(DISTINCT origin) = 2 THEN 'BOTH' ELSE MIN(origin) END AS origin FROM users_combined GROUP BY user_id
), sales AS (
  SELECT CAST(year(t."timestamp") AS INTEGER) AS year, c.country, COALESCE(o.origin, 'UNKNOWN') AS origin, t.user_id, t.amount
  FROM transactions_clean t LEFT JOIN company_country c USING (business_id) LEFT JOIN origins o ON o.user_id = t.user_id WHERE t.declined = 0
)
SELECT concat_ws(',', CASE WHEN GROUPING(year) = 0 THEN 'year' END, CASE WHEN GROUPING(country) = 0 THEN 'country' END,
                 CASE WHEN GROUPING(origin) = 0 THEN 'origin' END) AS level,
       year, country, origin, COUNT(*) AS num_transactions,
       CAST(ROUND(SUM(CAST(amount AS DECIMAL(18,6))), 2) AS DOUBLE) AS total_sales, COUNT(DISTINCT user_id) AS num_users
FROM sales GROUP BY CUBE (year, country, origin)
