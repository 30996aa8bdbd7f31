WITH ok AS (SELECT user_id, CAST(date_trunc('month', "timestamp") AS DATE) AS m FROM transactions_clean
            WHERE declined = 0 AND user_id IS NOT NULL AND "timestamp" IS NOT NULL),
     c AS (SELECT user_id, MIN(m) AS cohort_month FROM ok GROUP BY user_id),
     s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY 1),
     a AS (SELECT DISTINCT c.cohort_month, ok.user_id,
                  CAST(datediff('month', c.cohort_month, ok.m) AS INTEGER) AS months_since
           FROM ok JOIN c ON ok.user_id = c.user_id)
SELECT a.cohort_month, a.months_since, COUNT(*) AS active_users, ANY_VALUE(s.cohort_size) AS cohort_size
FROM a JOIN s ON a.cohort_month = s.cohort_month GROUP BY 1, 2
