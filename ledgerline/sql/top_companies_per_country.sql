WITH company_country AS (
  SELECT company_id AS business_id, MIN(NULLIF(upper(trim(country)), '')) AS country
  FROM companies_raw GROUP BY company_id
), c AS (
  SELECT cc.country, t.business_id, SUM(CAST(t.amount AS DECIMAL(18,6))) AS s
  FROM transactions_clean t JOIN company_country cc ON cc.business_id = t.business_id
  WHERE t.declined = 0 AND cc.country IS NOT NULL GROUP BY 1, 2),
  r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY country ORDER BY s DESC, business_id ASC) AS rk FROM c)
SELECT country, business_id, CAST(ROUND(s, 2) AS DOUBLE) AS total_sales, CAST(rk AS INTEGER) AS rank FROM r WHERE rk <= 3
