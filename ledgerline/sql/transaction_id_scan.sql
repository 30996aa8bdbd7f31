SELECT id FROM transactions_raw
