WITH g AS (
  SELECT c.company_name, c.phone, c.country, SUM(CAST(t.amount AS DECIMAL(18,6))) AS s, COUNT(t.amount) AS n
  FROM companies_raw c LEFT JOIN transactions_clean t ON c.company_id = t.business_id
  GROUP BY c.company_name, c.phone, c.country
)
SELECT company_name, phone, country, (CASE WHEN n = 0 THEN NULL ELSE sign(CAST((s) * 1000000 AS HUGEINT)) * ((2 * abs(CAST((s) * 1000000 AS HUGEINT)) + (CAST(n AS HUGEINT) * 10000)) // (2 * (CAST(n AS HUGEINT) * 10000))) / 100.0 END) AS average_amount,
       CASE WHEN n > 0 AND s > 260 * n THEN 'Premium' ELSE 'Standard' END AS client_tier
FROM g
