SELECT CAST(floor(lat) AS INTEGER) AS cell_lat, CAST(floor(longitude) AS INTEGER) AS cell_lon, COUNT(*) AS num_rows,
       CAST(ROUND(COALESCE(SUM(CASE WHEN declined = 0 THEN CAST(amount AS DECIMAL(18,6)) END), 0), 2) AS DOUBLE) AS total_accepted
FROM transactions_clean WHERE lat BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY 1, 2
