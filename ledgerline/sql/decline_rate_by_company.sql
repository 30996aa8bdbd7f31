SELECT business_id, COUNT(declined) AS num_rows, COUNT(CASE WHEN declined = 1 THEN 1 END) AS num_declined,
       CAST(COUNT(CASE WHEN declined = 1 THEN 1 END) AS DOUBLE) / NULLIF(COUNT(declined), 0) AS decline_rate
FROM transactions_raw GROUP BY business_id
