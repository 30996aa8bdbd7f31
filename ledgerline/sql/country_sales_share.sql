WITH company_country AS (
  SELECT company_id AS business_id, MIN(NULLIF(upper(trim(country)), '')) AS country
  FROM companies_raw GROUP BY company_id
), c AS (
  SELECT cc.country, SUM(CAST(t.amount AS DECIMAL(18,6))) AS s, COUNT(*) AS n
  FROM transactions_clean t LEFT JOIN company_country cc ON cc.business_id = t.business_id
  WHERE t.declined = 0 GROUP BY 1)
SELECT country, CAST(ROUND(s, 2) AS DOUBLE) AS total_sales, n AS num_transactions,
       CAST(s AS DOUBLE) / NULLIF(CAST(SUM(s) OVER () AS DOUBLE), 0) AS share
FROM c
