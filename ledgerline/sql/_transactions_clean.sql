SELECT id AS transaction_id,
       COALESCE(CASE WHEN regexp_matches(trim(amount), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(amount) AS DOUBLE) END, 0.0) AS amount,
       timezone('UTC', "timestamp") AS "timestamp",
       CASE WHEN regexp_matches(trim(lat), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(lat) AS DOUBLE) END AS lat,
       CASE WHEN regexp_matches(trim(longitude), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS longitude,
       COALESCE(list_transform(string_split(product_ids, ','), lambda x: CAST(trim(x) AS BIGINT)), []::BIGINT[]) AS product_ids,
       user_id, card_id, business_id, declined,
       timezone('UTC', ingested_at) AS ingested_at
FROM transactions_raw
