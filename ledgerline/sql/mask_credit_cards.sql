SELECT id AS card_id, user_id,
       array_to_string(list_transform(string_split(pan, ''), lambda c, i:
         CASE WHEN regexp_matches(c, '[0-9]')
                   AND length(regexp_replace(substr(pan, 1, i), '[^0-9]', '', 'g'))
                       <= length(regexp_replace(pan, '[^0-9]', '', 'g')) - 4
              THEN '*' ELSE c END), '') AS pan_masked,
       CASE WHEN length(iban) > 4 THEN repeat('*', length(iban) - 4) || right(iban, 4) ELSE iban END AS iban_masked,
       expiring_date
FROM credit_cards_raw
