WITH r AS (SELECT *, row_number() OVER () AS rid FROM transactions_raw),
     bad_prod AS (
       SELECT DISTINCT rid FROM (
         SELECT rid, CAST(trim(unnest(string_split(product_ids, ','))) AS BIGINT) AS pid FROM r WHERE product_ids IS NOT NULL) x
       WHERE NOT EXISTS (SELECT 1 FROM products_raw p WHERE p.id = x.pid)),
     users AS (SELECT id FROM american_users_raw UNION SELECT id FROM european_users_raw),
     flags AS (
       SELECT r.id, timezone('UTC', r.ingested_at) AS ingested_at, list_sort(list_filter([
         CASE WHEN NOT COALESCE(regexp_matches(trim(r.amount), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') AND isfinite(TRY_CAST(trim(r.amount) AS DOUBLE)), FALSE) THEN 'bad_amount' END,
         CASE WHEN NOT (COALESCE(regexp_matches(trim(r.lat), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'), FALSE) AND COALESCE(regexp_matches(trim(r.longitude), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'), FALSE)) THEN 'bad_coordinates' END,
         CASE WHEN r."timestamp" IS NULL THEN 'missing_timestamp' END,
         CASE WHEN r.declined IS NULL THEN 'missing_declined' END,
         CASE WHEN r.user_id IS NULL THEN 'missing_user' END,
         CASE WHEN r.user_id IS NOT NULL AND r.user_id NOT IN (SELECT id FROM users) THEN 'unknown_user' END,
         CASE WHEN r.business_id IS NULL THEN 'missing_business' END,
         CASE WHEN r.business_id IS NOT NULL AND r.business_id NOT IN (SELECT company_id FROM companies_raw WHERE company_id IS NOT NULL) THEN 'unknown_business' END,
         CASE WHEN r.rid IN (SELECT rid FROM bad_prod) THEN 'unknown_product' END
       ], lambda x: x IS NOT NULL)) AS reasons
       FROM r)
SELECT id, ingested_at, reasons FROM flags WHERE len(reasons) > 0
