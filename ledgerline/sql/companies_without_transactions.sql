SELECT c.company_id, c.company_name, c.country FROM companies_raw c
WHERE NOT EXISTS (SELECT 1 FROM transactions_raw t WHERE t.business_id = c.company_id)
