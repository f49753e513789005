SELECT feed, seq, phone_full, phone_last10, phone_or_null FROM phones
