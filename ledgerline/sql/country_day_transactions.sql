SELECT c.country, CAST(t."timestamp" AS DATE) AS transaction_date, t.transaction_id, t.amount
FROM transactions_clean t JOIN companies_raw c ON t.business_id = c.company_id
WHERE c.country = 'Germany' AND CAST(t."timestamp" AS DATE) = DATE '2022-03-12'
ORDER BY t.amount DESC
