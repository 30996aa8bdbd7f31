SELECT company_name, phone, country, COUNT(DISTINCT company_id) AS num_ids,
       list_sort(list_distinct(list(company_id))) AS company_ids
FROM companies_raw GROUP BY company_name, phone, country HAVING COUNT(DISTINCT company_id) >= 2
