SELECT business_id, COUNT(*) AS num_rows, MIN(timezone('UTC', "timestamp")) AS first_seen, MAX(timezone('UTC', "timestamp")) AS last_seen
FROM transactions_raw t
WHERE business_id IS NULL OR NOT EXISTS (SELECT 1 FROM companies_raw c WHERE c.company_id = t.business_id)
GROUP BY business_id
