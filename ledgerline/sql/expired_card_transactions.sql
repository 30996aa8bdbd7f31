WITH e AS (
  SELECT id AS card_id, MAX(d) AS expiry_date FROM (
    SELECT id, CASE WHEN regexp_matches(expiring_date, '^[0-9]{2}/[0-9]{2}/[0-9]{2}$')
                    THEN TRY_CAST(try_strptime('20' || substr(expiring_date, 7, 2) || '-' || substr(expiring_date, 1, 2)
                                  || '-' || substr(expiring_date, 4, 2), '%Y-%m-%d') AS DATE) END AS d
    FROM credit_cards_raw) x
  WHERE d IS NOT NULL GROUP BY id
)
SELECT t.id, t.card_id, CAST(timezone('UTC', t."timestamp") AS DATE) AS transaction_date, e.expiry_date
FROM transactions_raw t JOIN e ON t.card_id = e.card_id
WHERE CAST(timezone('UTC', t."timestamp") AS DATE) > e.expiry_date
