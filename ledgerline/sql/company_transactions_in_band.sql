SELECT c.company_name, c.country, CAST(t."timestamp" AS DATE) AS transaction_date
FROM transactions_clean t JOIN companies_raw c ON c.company_id = t.business_id
WHERE t.declined = 0 AND t.amount BETWEEN 100 AND 200
  AND CAST(t."timestamp" AS DATE) IN (DATE '2015-04-29', DATE '2018-07-20', DATE '2024-03-13')
ORDER BY transaction_date DESC
