WITH d AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS transaction_date,
                  (epoch_us(ingested_at) - epoch_us("timestamp")) / 3600000000.0 AS delay
           FROM transactions_raw WHERE "timestamp" IS NOT NULL)
SELECT transaction_date, COUNT(*) AS num_rows, COUNT(CASE WHEN delay > 48 THEN 1 END) AS num_late, MAX(delay) AS max_delay_hours_seen
FROM d GROUP BY 1
