WITH company_country AS (
  SELECT company_id AS business_id, MIN(NULLIF(upper(trim(country)), '')) AS country
  FROM companies_raw GROUP BY company_id
)
SELECT cc.country, CAST(date_trunc('month', t."timestamp") AS DATE) AS month,
       CAST(ROUND(SUM(CAST(t.amount AS DECIMAL(18,6))), 2) AS DOUBLE) AS total_sales, COUNT(*) AS num_transactions
FROM transactions_clean t LEFT JOIN company_country cc ON cc.business_id = t.business_id
WHERE t.declined = 0 AND t."timestamp" IS NOT NULL
GROUP BY 1, 2
