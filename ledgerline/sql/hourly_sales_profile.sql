SELECT CAST(hour("timestamp") AS INTEGER) AS hour, COUNT(*) AS num_rows, COUNT(CASE WHEN declined = 0 THEN 1 END) AS num_accepted,
       CAST(ROUND(COALESCE(SUM(CASE WHEN declined = 0 THEN CAST(amount AS DECIMAL(18,6)) END), 0), 2) AS DOUBLE) AS total_accepted,
       (CASE WHEN COUNT(CASE WHEN declined = 0 THEN 1 END) = 0 THEN NULL ELSE sign(CAST((SUM(CASE WHEN declined = 0 THEN CAST(amount AS DECIMAL(18,6)) END)) * 1000000 AS HUGEINT)) * ((2 * abs(CAST((SUM(CASE WHEN declined = 0 THEN CAST(amount AS DECIMAL(18,6)) END)) * 1000000 AS HUGEINT)) + (CAST(COUNT(CASE WHEN declined = 0 THEN 1 END) AS HUGEINT) * 10000)) // (2 * (CAST(COUNT(CASE WHEN declined = 0 THEN 1 END) AS HUGEINT) * 10000))) / 100.0 END) AS avg_accepted
FROM transactions_clean WHERE "timestamp" IS NOT NULL GROUP BY 1
