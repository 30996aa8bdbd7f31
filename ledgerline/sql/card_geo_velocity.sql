WITH latest AS (
  SELECT d.* FROM (SELECT DISTINCT transaction_id, amount, "timestamp", lat, longitude, product_ids, user_id, card_id, business_id, declined, ingested_at FROM transactions_clean) d
  JOIN (SELECT transaction_id AS tid, MAX(ingested_at) AS mx FROM transactions_clean GROUP BY 1) m
    ON d.transaction_id = m.tid AND d.ingested_at = m.mx),
  r AS (SELECT card_id, transaction_id, "timestamp", lat, longitude,
               LAG(transaction_id) OVER w AS prev_transaction_id, LAG("timestamp") OVER w AS pts,
               LAG(lat) OVER w AS plat, LAG(longitude) OVER w AS plon
        FROM latest WHERE card_id IS NOT NULL AND "timestamp" IS NOT NULL
          AND lat BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
        WINDOW w AS (PARTITION BY card_id ORDER BY "timestamp", transaction_id)),
  d AS (SELECT card_id, transaction_id, prev_transaction_id,
               2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(lat - plat) / 2), 2)
                 + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(longitude - plon) / 2), 2)))) AS distance_km,
               (epoch_us("timestamp") - epoch_us(pts)) / 3600000000.0 AS hours_between
        FROM r WHERE prev_transaction_id IS NOT NULL)
SELECT card_id, transaction_id, prev_transaction_id, distance_km, hours_between,
       CASE WHEN hours_between <> 0 THEN distance_km / hours_between END AS speed_kmh
FROM d WHERE distance_km > 500 AND (hours_between = 0 OR distance_km / hours_between > 900)
