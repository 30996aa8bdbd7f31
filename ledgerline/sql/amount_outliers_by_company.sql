WITH ok AS (SELECT * FROM transactions_clean WHERE declined = 0 AND business_id IS NOT NULL),
     s AS (SELECT business_id, COUNT(*) AS n, AVG(amount) AS company_mean, STDDEV_POP(amount) AS company_std
           FROM ok GROUP BY business_id)
SELECT ok.transaction_id, ok.business_id, ok.amount, s.company_mean, s.company_std
FROM ok JOIN s ON ok.business_id = s.business_id
WHERE s.n >= 10 AND s.company_std > 0 AND ok.amount > s.company_mean + 3 * s.company_std
