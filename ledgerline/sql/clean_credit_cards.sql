SELECT id AS card_id, user_id, iban, pan, cvv, track1, track2, expiring_date FROM credit_cards_raw
