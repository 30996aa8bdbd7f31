WITH j AS (
  SELECT t.user_id, u.name || ' ' || u.surname AS name, u.email, t."timestamp", t.transaction_id, t.amount,
         ROW_NUMBER() OVER (PARTITION BY t.user_id ORDER BY t."timestamp" ASC NULLS FIRST, t.transaction_id, (u.name || ' ' || u.surname) ASC NULLS FIRST, u.email ASC NULLS FIRST) AS rn,
         SUM(CAST(t.amount AS DECIMAL(18,6))) OVER (PARTITION BY t.user_id ORDER BY t."timestamp" ASC NULLS FIRST, t.transaction_id, (u.name || ' ' || u.surname) ASC NULLS FIRST, u.email ASC NULLS FIRST
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
  FROM transactions_clean t JOIN users_combined u ON t.user_id = u.user_id
  WHERE t.declined = 0
)
SELECT user_id, name, email, "timestamp" AS date_of_sale, amount, (CASE WHEN 3 = 0 THEN NULL ELSE sign(CAST((s) * 1000000 AS HUGEINT)) * ((2 * abs(CAST((s) * 1000000 AS HUGEINT)) + (CAST(3 AS HUGEINT) * 10000)) // (2 * (CAST(3 AS HUGEINT) * 10000))) / 100.0 END) AS avg_3_sales,
       CAST(rn AS INTEGER) AS row_num
FROM j WHERE rn = 3
ORDER BY avg_3_sales DESC
